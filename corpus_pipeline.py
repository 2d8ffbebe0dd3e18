"""From a table of raw documents to token ids for training, in five stages.

Every stage is written as Parquet and read again by the next one, so a run that
loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import language_id, piece_codec, queries, repeated_passages, similar_documents, source_mix
from adledger.llm.free_names import free_names
from adledger.session import materialize, new_work_dir

#: A passage of more than fifty words that repeats is boilerplate or a copy.
PASSAGE_WORDS = 51
MIN_LEAD = 0.2
#: Texts run to kilobytes, so Python workers get fewer of them at once than Spark's default.
ROWS_PER_BATCH = 1000


def with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Every different document once, with a unique whole number, and the name of that column.

    The key is ``doc_id``. Rows that share an id or have none get a hash of id and
    text instead, and of those equal in both one stays.
    """
    key, own_id, rows = free_names(docs, "key", "id", "rows")
    ids = docs.groupBy(F.col("doc_id").alias(own_id)).agg(F.count("*").alias(rows))
    unclear = materialize(ids.where((F.col(rows) > 1) | F.col(own_id).isNull()))
    if unclear.isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    marked = docs.join(unclear, F.col("doc_id").eqNullSafe(F.col(own_id)), "left")
    clear = marked.where(F.col(rows).isNull()).select(*docs.columns, F.col("doc_id").alias(key))
    hashed = marked.where(F.col(rows).isNotNull()).select(*docs.columns, F.xxhash64("doc_id", "text").alias(key))
    return clear.union(hashed.dropDuplicates([key])), key


def drop_unclear_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with one clear language; it also fills a missing ``lang``.

    Null texts and those without a letter have no language, so they go.
    As the first stage it sets the session's Arrow batch size for all of them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    (own,) = free_names(docs, "found")
    found = docs.withColumn(own, language_id.identify(language_id.learn_languages(docs), F.col("text")))
    clear = found.where((F.col(f"{own}.lang") != language_id.UNDETERMINED) & (F.col(f"{own}.lead") >= MIN_LEAD))
    return clear.withColumn("lang", F.coalesce("lang", f"{own}.lang")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every component of near copies, and one row of each document."""
    keyed, key = with_keys(docs)
    others = similar_documents.match_similar(keyed, key=key).where(F.col("component_id") != F.col(key)).select(key)
    return keyed.join(others, key, "left_anti").select(docs.columns)


def drop_later_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that occurred before; documents of which nothing is left go."""
    keyed, key = with_keys(docs)
    (own,) = free_names(keyed, "cut")
    cut = repeated_passages.cut_repeated(keyed, PASSAGE_WORDS, keep="first", key=key, unit="words", result=own)
    whole = F.col(f"{own}.n_removed") == 0
    left = cut.where(whole | (F.trim(f"{own}.kept_text") != ""))
    text = F.when(whole, F.col("text")).otherwise(F.col(f"{own}.kept_text"))
    return left.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares.

    Whole rows go through the mix, so that each gets its own copies, also if rows
    share an id or have none.
    """
    rows = docs.select(F.struct(docs.columns).alias("doc"), "text", "source")
    mixed = source_mix.mix_sources(rows, key="doc").where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document; a null or empty text has none."""
    pieces = piece_codec.encode_pieces(F.col("text"), queries.piece_model())
    return docs.select("doc_id", pieces.alias("pieces")).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("language ID", drop_unclear_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", drop_later_passages),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs, root = queries.documents(spark, tables_dir), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
