"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps or changes, with their columns; the last returns packed pieces.  `run`
writes every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm import mixing, near_duplicates, packing, personal_data, quality
from wxledger.llm.staging import staged, unused
from wxledger.sources.tables import read_table


BATCH_ROWS = 1000


def _bound_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in small batches; executors hold several of them at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(setting))
    spark.conf.set(setting, min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    _bound_batches(spark)
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    score = unused(docs, "_score")
    return quality.score_quality(docs, model, to=score).where(F.col(score) >= quality.THRESHOLD).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows count as the same document only if both id and text are equal; of such
    rows one stays.  Ids may be null, and different texts may share one.
    """
    _bound_batches(spark)
    key = unused(docs, "_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    repeated = staged(keyed.groupBy(key).count().where("count > 1").select(key), "corpus-repeated")
    # Only repeated rows are shuffled with their texts.
    once = keyed.join(repeated, key, "left_anti").unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    groups = near_duplicates.group_near_duplicates(once, size=5, percent=80, doc_id=key).where("n_shingles > 0")
    members = staged(groups.select(F.col("doc_id").alias(key), "component_id").join(once.select(key, F.col("doc_id").alias("id")), key), "corpus-members")
    first = F.min(F.struct(F.col("id").isNull(), "id", key))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    others = members.join(kept, key, "left_anti").select(key)
    return once.join(others, key, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    _bound_batches(spark)
    redacted = personal_data.redact(docs, personal_data.fit_spans(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks for: not at all, once or twice."""
    return mixing.repeat_documents(docs).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the tokenised documents with their place in a sequence."""
    _bound_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("mixing sources", mix_to_weights),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
