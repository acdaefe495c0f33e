"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.bpe import decode_ids, encode_texts
from spendscope.llm.hard_negatives import mine_hard_negatives
from spendscope.llm.language import fit_language_model, identify_language, sample_labelled
from spendscope.llm.neighbours import nearest_neighbours
from spendscope.llm.packing import pack_documents
from spendscope.llm.personal import KINDS as PERSONAL_KINDS
from spendscope.llm.personal import find_personal_data, learn_personal_data
from spendscope.llm.quality_rules import judge_quality
from spendscope.llm.secrets import FOUND, find_secrets, learn_secrets
from spendscope.llm.secrets import KINDS as SECRET_KINDS
from spendscope.llm.shared import kept, shared_folder
from spendscope.llm.simhash import near_duplicates
from spendscope.llm.spans import written
from spendscope.llm.text_scores import score_texts
from spendscope.llm.token_store import read_token_store, write_token_store
from spendscope.llm.url_filter import HOST_RULES, filter_urls, site_rule
from spendscope.llm.whitening import fit_whitening, identity_error, usable, whiten
from spendscope.llm.word_ids import tokenizer_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids with an end mark after each document, and check what the files hold."""
    path = shared_folder(spark, "token-store")
    write_token_store(_table(spark, folder, "documents"), path, tokenizer_path(), end_id=1)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32"))


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests tell whether two runs or two encoders agree."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, tokenizer_path()).drop("text")
    return decode_ids(encoded, tokenizer_path()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of near-duplicate documents."""
    groups = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by length, symbols, stop words and repetition."""
    judged = judge_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines")


# Sites that are wanted or not, whatever their names say; the longest fitting rule decides.
SITE_RULES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decide for every page by its URL whether to keep it."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return filter_urls(pages, [*SITE_RULES, *HOST_RULES]).select("page_id", "host", "path", "rule", "verdict")


def nearest_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language with a model that a fifth of the documents took no part in."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(*sample_labelled(documents.where(~held_out), "doc_id", "text", "lang"))
    judged = identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return judged.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, learn_secrets(documents)).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != FOUND)
    return found.select("doc_id", *[_count("secrets", k) for k in SECRET_KINDS], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, learn_personal_data(documents)).drop("text")
    base = F.filter("personal", lambda s: s["kind"].isin(*PERSONAL_KINDS))
    return found.select("doc_id", *[_count("personal", k) for k in PERSONAL_KINDS], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("personal")).alias("spans"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path(), end_id=1)


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings, scaled to whole numbers, so that sums over them are exact; one row per vector and component."""
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = _table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select("vec_id", scaled.alias("x"))
    fitted = fit_whitening(rows, "x")
    done = kept(whiten(rows, "x", fitted), "whitened")
    n, deviation, explained = (F.lit(None).cast(kind) for kind in ("bigint", "decimal(38,0)", "array<double>"))
    for width, model in fitted.items():
        fits, scaled_up = F.size("x") == width, F.transform("x", lambda x: x * F.lit(model.rows))
        apart = F.zip_with(scaled_up, F.lit([int(s) for s in model.sums]), lambda x, s: (x - s).cast("decimal(19,0)"))
        squares = F.transform(apart, lambda d: d * d)
        n = F.when(fits, F.lit(model.rows)).otherwise(n)
        deviation = F.when(fits, F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))).otherwise(deviation)
        explained = F.when(fits, F.lit((model.values / (model.trace or 1)).tolist())).otherwise(explained)
    each = done.select("vec_id", n.cast("bigint").alias("n"), deviation.try_cast("bigint").alias("deviation"), explained.alias("shares"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("shares")[F.col("at")].alias("explained"), F.lit(identity_error(done)).cast("double").alias("identity_error"))


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mine negatives for every hundredth embedding, in whole numbers; some labels are moved on, as if they were wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("x"), "embedding", label.alias("label"))
    mined = mine_hard_negatives(rows.where(usable(F.col("embedding"))), F.col("vec_id") % 100 == 0, vector="x")
    return mined.withColumns({c: F.col(c).cast("bigint") for c in ("positive_score", "negative_score")})


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model that a tenth of the documents took no part in."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(documents, ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
