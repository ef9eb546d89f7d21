"""Jobs that run the corpus operators on stored tables and report counts and digests.

Like the library's other jobs, each takes a Spark session and the directory containing the tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, transform

from loantrail.llm import personal_data
from loantrail.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
)
from loantrail.llm.compression_bands import assess_quality
from loantrail.llm.decontamination import flag_contamination
from loantrail.llm.licences import scan_licences, train_licence_model
from loantrail.llm.line_dedup import deduplicate_lines
from loantrail.llm.packing import TOKEN_ID_BYTES, pack_sequences
from loantrail.llm.sanitisation import sanitise
from loantrail.llm.secret_ledger import BASE_RULES, BlobLedger, scan_history
from loantrail.llm.simhash import simhash_components
from loantrail.llm.substring_dedup import remove_repeated_passages
from loantrail.sources.tables import table_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# DuckDB query that computes the expected ``chat_round_trip`` digests from the raw conversations.
CHAT_DIGESTS_SQL = """
    WITH joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn) AS turns,
               string_agg(concat(if(role = 'assistant', text, '')), '' ORDER BY turn) AS learned
        FROM conversations
        GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(turns) AS turns_sha256,
           length(learned) AS loss_chars, sha256(learned) AS loss_sha256
    FROM joined"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "conversations"))


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and overlap size."""
    flagged = flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(items)) AS n_items",
        "array_join(CAST(items.item_id AS array<string>), ',') AS items",
        "aggregate(items, 0L, (total, item) -> total + item.matched_tokens) AS matched_tokens",
        "aggregate(items, 0L, (total, item) -> total + item.changed_slots) AS changed_slots",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, compression metrics and quality filter result."""
    return assess_quality(read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    return simhash_components(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report the position of each piece."""
    docs = read_documents(spark, data_dir)
    sequences = pack_sequences(docs, tokenizer_file or default_tokenizer_file())
    return explode_pieces(sequences).drop("token_ids")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``token_ids`` and their CRC-32."""
    ids_expr = f"substring(token_ids, int({TOKEN_ID_BYTES} * offset + 1), int({TOKEN_ID_BYTES} * length))"
    return sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({ids_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"{ids_expr} AS token_ids",
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format and reparse conversations, returning digests of their turns and loss segments.

    Comparing these with the source verifies that the template is lossless and its loss mask is
    correct.
    """
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    unescaped = transform(
        loss_segments, lambda segment: template.unescape(segment["text"])
    )
    parsed = format_conversations(turns, template).withColumns(
        {
            "turns": parse_turns(col("text"), template),
            "learned": array_join(unescaped, ""),
        }
    )
    serialised_turns = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({serialised_turns}, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "final_state",
        "valid",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one character or word edit of an earlier line in the corpus."""
    return deduplicate_lines(read_documents(spark, data_dir), max_word_edits=1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that duplicate an earlier document.

    Reports the amount removed from each document and a digest of the remaining text.
    """
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that disclose it."""
    summary_exprs = _build_span_summary_exprs("spans", personal_data.PII_KINDS)
    sanitised = sanitise(read_documents(spark, data_dir))
    return sanitised.selectExpr(
        "doc_id", *summary_exprs, "sha2(text, 256) AS sanitised_sha256"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licence families and highest match scores."""
    docs = read_documents(spark, data_dir)
    return scan_licences(docs, train_licence_model(docs)).selectExpr(
        "doc_id",
        "array_join(families, ',') AS families",
        "bigint(size(notices)) AS n_notices",
        "array_max(notices.probability) AS probability",
        "array_max(notices.similarity) AS similarity",
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans. With ``ledger_dir``, later runs scan only new content."""
    scanned = scan_history(
        read_documents(spark, data_dir), BlobLedger(spark, ledger_dir)
    )
    summary_exprs = _build_span_summary_exprs(
        "secrets", [rule.kind for rule in BASE_RULES]
    )
    return scanned.selectExpr("path.doc_id", *summary_exprs, "blob_id")


def _build_span_summary_exprs(spans_col: str, base_kinds: Sequence[str]) -> list[str]:
    """Build SQL for counts per base kind, a base span digest, and all spans as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    base_spans = (
        f"filter({spans_col}, s -> s.kind IN ({', '.join(map(repr, base_kinds))}))"
    )
    return [
        *(
            f"bigint(size(filter({spans_col}, s -> s.kind = '{k}'))) AS n_{k}"
            for k in base_kinds
        ),
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans(spans_col)} AS spans",
    ]
