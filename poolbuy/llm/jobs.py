"""Jobs that run each operator with production settings on a ``documents``, ``pages`` or ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from poolbuy import defaults
from poolbuy.llm import (
    documents,
    mixing,
    neighbours,
    packing,
    pieces,
    ppm,
    prefix_counts,
    quality,
    secrets,
    simhash,
    substrings,
    unigram,
    warc,
)
from poolbuy.llm.segments import read_vocabulary
from poolbuy.sources import files, scratch
from poolbuy.sources.store import Store

FOLDS = 10
SOURCE_WEIGHTS = (5, 2, 1)

COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

QUERY_STRIDE = 50
NEIGHBOURS = 5

# A file below this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table. If it has only a few small files, repartition it across cores, since text processing is slow."""
    path = files.join(folder, f"{name}.parquet")
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < parallelism
        and files.FileSystem(spark, path).size(path) < _ROW_GROUP_BYTES
    )
    return df.repartition(parallelism) if needs_repartition else df


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability under a PPM model and a unigram baseline, holding out one fold."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    baseline_df = unigram.score(docs, ~is_held_out).withColumnRenamed(
        "score", "base_score"
    )
    doc_key = struct("doc_id", "text_hash")
    ppm_scores = ppm.score(docs, ~is_held_out).groupBy(doc_key)
    ppm_scores = ppm_scores.agg(
        struct(
            *(F.max(name).alias(name) for name in ("score", "n_symbols", "code_bits"))
        )
    )
    joined_df, scores_col = documents.join_value_column(
        baseline_df, doc_key, ppm_scores, "inner"
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return joined_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *count_cols,
        "base_score",
        f"{scores_col}.*",
    )


def archive_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``target``, then read them back and return an index."""
    pages_df = spark.read.parquet(files.join(folder, "pages.parquet"))
    archive_path = target or scratch.new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_records(pages_df, defaults.AS_OF),
        warc.build_page_chunks(pages_df),
        archive_path,
    )
    return warc.index_pages(warc.read_chunks(spark, archive_path))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's SimHash fingerprint and the lowest id in its connected component of near duplicates."""
    components_df = simhash.assign_components(
        simhash.compute_fingerprints(read_table(spark, folder, "documents"))
    )
    return components_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a hash of the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated_df = substrings.remove_repeats(docs, substrings.find_repeats(docs))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mix the same size as the corpus."""
    plan_df = plan_source_mix(read_table(spark, folder, "documents"))
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def count_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each text's bytes and tokens, and the characters that fit within the token limit."""
    model = read_vocabulary(COUNTING_VOCABULARY, tokenizer_folder)
    return prefix_counts.count_prefixes(
        read_table(spark, folder, "documents"), model
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        prefix_counts.total_tokens().cast("long").alias("n_tokens"),
        (prefix_counts.total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        prefix_counts.longest_prefix_within(TOKEN_LIMIT)
        .cast("long")
        .alias("chars_within_limit"),
    )


def chunk_for_packing(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize and chunk ``docs``, returning each chunk with its token ids and their checksum."""
    chunks_df = pieces.tokenize_and_chunk(
        docs,
        read_vocabulary(PACKING_VOCABULARY, tokenizer_folder),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


def pack_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    chunks_df = chunk_for_packing(
        read_table(spark, folder, "documents"), tokenizer_folder
    )
    return packing.pack(chunks_df.drop("token_ids"), SEQUENCE_TOKENS).pieces


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the nearest neighbours of each vector whose id is a multiple of ``QUERY_STRIDE``."""
    vectors_df = spark.read.parquet(files.join(folder, "embeddings.parquet"))
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(
        queries_df, vectors_df, NEIGHBOURS, neighbours.fit(vectors_df, NEIGHBOURS)
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's main quality signals, whether it passes the filter, and its probability of good quality."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality.score_quality(read_table(spark, folder, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def scan_secrets(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Scan each text for secrets. ``target`` stores the scan state; reuse it to scan only new data on later runs."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.scan(
        read_table(spark, folder, "documents"), ["doc_id"], Store(spark, target)
    ).select(
        "path.doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        score_documents,
        archive_pages,
        group_near_duplicates,
        remove_repeated_passages,
        mix_sources,
        count_tokens,
        pack_documents,
        find_neighbours,
        judge_quality,
        scan_secrets,
    )
}
