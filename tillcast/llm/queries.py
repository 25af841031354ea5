"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.corpus import read_table
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.main_text import extract_main_text, fit_extractor
from tillcast.llm.personal_data import RECOGNIZERS, find_pii
from tillcast.llm.secret_scan import DETECTORS, scan_secrets
from tillcast.llm.spans import format_spans
from tillcast.llm.text_duplicates import find_near_duplicates
from tillcast.llm.token_files import read_token_files, write_token_files
from tillcast.llm.tokenizing import tokenizer_path
from tillcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillcast.llm.url_rules import judge_urls
from tillcast.llm.vector_duplicates import find_similar_vectors
from tillcast.scratch import create_scratch_dir

END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7
PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"

# URL filtering rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _filter_spans(field: str, *values: str) -> Column:
    return F.filter("spans", lambda span: span[field].isin(*values))


def _span_report_columns(mandatory_kinds: Sequence[str]) -> list[Column]:
    """Build the report columns: a count per mandatory kind, a SHA-256 digest of those spans and a list of all spans."""
    return [
        *(
            F.size(_filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in mandatory_kinds
        ),
        F.sha2(format_spans(_filter_spans("kind", *mandatory_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    ]


def secrets_by_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credentials in each document, treating ``source`` as the owner and ``doc_id`` as the repository."""
    secrets_df = scan_secrets(
        read_table(spark, sf_dir, "documents"), owner="source", repository="doc_id"
    )
    verdict_counts = (
        F.size(_filter_spans("verdict", name)).cast("long").alias(f"n_{name}")
        for name in ("live", "example")
    )
    return secrets_df.select(
        "doc_id",
        *_span_report_columns(
            [detector.kind for detector in DETECTORS if detector.mandatory]
        ),
        *verdict_counts,
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    pii_df = find_pii(read_table(spark, sf_dir, "documents"))
    report_columns = _span_report_columns(
        [recognizer.kind for recognizer in RECOGNIZERS if recognizer.mandatory]
    )
    return pii_df.select(
        "doc_id", *report_columns, F.array_max("spans.score").alias("top_score")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document fall within benchmark 10-grams, and which benchmark items match."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, along with the matching rule."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = spark.range(1).select(F.inline(rules)).toDF("verdict", "host", "path")
    return judge_urls(read_table(spark, sf_dir, "pages"), rules_df)


def close_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.9, and return each one's links and cluster."""
    return find_similar_vectors(read_table(spark, sf_dir, "embeddings"), min_cosine=0.9)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using two-word shingles and a similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=2, percent=80
    ).drop("n_rows")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as Simple-8b token files, read them back and report each document's offset and checksum."""
    documents = read_table(spark, sf_dir, "documents")
    output_dir = create_scratch_dir(spark, "token-files")
    write_token_files(
        documents, output_dir, tokenizer_path(FILE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the ``labels`` table, holding out a third of the labels for evaluation."""
    return fit_toxicity(
        documents, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read_table(spark, sf_dir, "documents")
    return score_toxicity(
        documents, train_toxicity_model(spark, documents, sf_dir)
    ).select(
        "doc_id",
        _is_held_out().eqNullSafe(True).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )
