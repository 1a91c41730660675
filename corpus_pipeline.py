"""From crawled documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before has kept and
the source folder, and returns a DataFrame.  ``run`` writes every stage's
result to the session's shared checkpoint folder and reads it back, so a lost
executor costs one stage's tasks at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm import decontamination, quality, queries, repeats, simhash
from readership.sources.files import table_path
from readership.sources.workspace import new_scratch_dir

#: Shorter benchmark items are ordinary phrases; documents that hold one stay.
BENCHMARK_WORDS = 5


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones finds good."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.score(F.col("text"), quality.fit(docs, labels)) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, simhash.SHINGLE, simhash.MAX_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go."""
    cut = repeats.without_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that give away no benchmark item of ``BENCHMARK_WORDS`` or more."""
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    found = decontamination.items_in_texts(docs, benchmark, min_words=BENCHMARK_WORDS)
    # Read back from files, so that Spark knows the table's size before it plans the join.
    folder = new_scratch_dir(spark, "contaminated")
    found.select("text_key").distinct().write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    return docs.join(texts, decontamination.text_key(docs.text) == texts.text_key, "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The tokens of every document."""
    return queries.pieces_of(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    folder = new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
