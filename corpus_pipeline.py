"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pseudonymise and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from weirstone.llm import production
from weirstone.llm.command import build_job_parser, write_result
from weirstone.llm.decontamination import drop_contaminated
from weirstone.llm.near_duplicates import drop_near_duplicates
from weirstone.llm.packing import pack_documents
from weirstone.llm.pii import replace_personal_data
from weirstone.llm.quality import quality_score, train_quality_classifier
from weirstone.llm.vocabulary import load_vocabulary
from weirstone.sources.datasets import read_dataset
from weirstone.workspace import scoped_scratch_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; if there are no labels, all rows are kept."""
    production.configure_arrow_batch_size(spark)
    model = train_quality_classifier(
        docs, read_dataset(spark, sf_dir, "labels").filter(~production.is_held_out())
    )
    return docs.filter(quality_score(model) >= production.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per group and all texts with no words."""
    production.configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    production.configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    production.configure_arrow_batch_size(spark)
    wrapped_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_replaced") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return (
        replace_personal_data(wrapped_docs, production.get_surrogate_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each document chunk. Null text becomes a single EOS token."""
    production.configure_arrow_batch_size(spark)
    return pack_documents(docs, load_vocabulary(production.PACKING_VOCABULARY))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_surrogates", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared storage and read by the next stage."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scoped_scratch_path(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    write_result(run, build_job_parser(__doc__).parse_args())
