"""Jobs: each reads the tables of a source folder and returns (or writes) a result."""
