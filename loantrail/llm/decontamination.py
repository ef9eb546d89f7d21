"""Detect benchmark items in a corpus, including copies with changed numbers, names and units.

Documents and items are normalised to templates, in which each number, name and unit becomes a typed
placeholder (a *slot*), and are joined on hashed template windows. Hits with the same offset between
document and item form an *alignment*. An alignment is accepted if it fills the slots consistently,
as a re-parameterised question does: equal item values stay equal, and distinct names stay distinct.

A window that is mostly slots is *ambiguous*: on its own it would match any table of figures. If its
values differ, it is accepted only within a contiguous run of hits that has as many words as an
unambiguous window, or that covers the whole item.

Everything runs in the JVM. The corpus is scanned once, and only the hits are shuffled. To avoid
join fan-out on boilerplate shared by many items, a common phrase that is too short to match on its
own is joined only to items for which the document also has other hits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loantrail.llm.documents import DOC_KEY_COLUMNS, select_keyed_texts, join_findings
from loantrail.llm.scratch import ScratchDirectory, materialise
from loantrail.operators.frames import aggregate, explode_distinct_sql, add_columns
from loantrail.operators.skew import broadcast_if_small, semi_join, anti_join

# English number words, and common units of length, mass, volume, time, speed and money.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
UNIT_SYMBOLS = (
    "mm cm m km ft mi mg g kg oz lb lbs ml l sec min h mph kph % $ € £ ¥".split()
)
UNIT_WORDS = (
    """millimeter centimeter meter kilometer metre kilometre yard mile gram kilogram ton
    ounce pound liter litre gallon cup second minute hour day week month year degree percent dollar
    euro cent""".split()
)
UNITS = [*UNIT_SYMBOLS, *UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]
UNITS += ["inch", "inches", "foot", "feet"]

# A token is encoded as a hash of its lower-case form, with its type in the two lowest bits.
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_TOKEN_PATTERN = r"[a-z\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[%$€£¥]"
_MAX_SLOT_SHARE = 5 / 8
# Which slot values are included in a window's join key.
_NO_SLOTS, _ALL_SLOTS, _FIRST_NAME = range(3)

# The window keys alone are small enough to broadcast for 100,000 items or more.
_MAX_BROADCAST_KEYS = 20_000_000
# A window is common if it occurs more often than this in the item index. Affects performance only.
_COMMON_WINDOW_THRESHOLD = 16


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a document to a benchmark item.

    A match must cover at least ``min_tokens`` of the item's tokens or ``min_share`` of them. An
    item shorter than ``window`` is treated as a single window. Items with fewer than
    ``shortest_item`` tokens are considered common phrases and never match. An alignment with at
    least ``verbatim_share`` of its tokens unchanged is a near-verbatim copy, and is accepted even
    if its slots are inconsistent.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    shortest_item: int = 5
    verbatim_share: float = 0.9


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the matched ``items`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each entry in ``items`` has the
    ``item_id``, the item length (``item_tokens``), the number of ``matched_tokens``, and how many
    of those differ (``changed_slots``). Matching ignores punctuation and whitespace, and also
    detects copies in all upper or all lower case.

    Null and empty texts never match, on either side. Rows with null or duplicate ids are evaluated
    on their own text. Other columns are ignored.
    """
    items_sql = (
        "collect_set(struct(item_id, item_tokens, matched_tokens, changed_slots))"
    )
    findings = aggregate(
        _matches(docs, benchmark, rules),
        DOC_KEY_COLUMNS,
        items=f"sort_array({items_sql})",
    )
    return join_findings(docs.select("doc_id", "text"), findings).selectExpr(
        "row.doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` would not flag, with all columns unchanged."""
    contaminated_keys = broadcast_if_small(
        _matches(docs, benchmark, rules).select(*DOC_KEY_COLUMNS)
    )
    return join_findings(docs, contaminated_keys, "left_anti").select("row.*")


def _matches(docs: DataFrame, benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    with ScratchDirectory(docs.sparkSession) as scratch:
        index = scratch.table(_build_item_windows(benchmark, rules))
        widths = index.selectExpr("collect_set(size(item_codes))").first()[0] or [
            rules.window
        ]
        encoded = select_keyed_texts(docs).selectExpr(
            *DOC_KEY_COLUMNS, f"{_encode_tokens('text')} AS codes"
        )
        keys = broadcast_if_small(
            index.select("window_key").distinct(), limit=_MAX_BROADCAST_KEYS
        )
        hits = _explode_windows(encoded, widths).join(keys, "window_key", "left_semi")
        pairs = _join_hits_to_items(
            _with_value_keys(hits).drop("keeps"), index, rules, scratch
        )
        return materialise(_judged(_extend_matches(pairs, rules), rules))


def _join_hits_to_items(
    hits: DataFrame, index: DataFrame, rules: MatchRules, scratch: ScratchDirectory
) -> DataFrame:
    """Join hits to item windows, skipping document-item pairs that share only boilerplate."""
    boilerplate = scratch.table(_find_boilerplate_windows(index, rules))
    if boilerplate.isEmpty():
        return hits.join(index, "window_key")
    hits = scratch.table(hits)
    selective_hits = hits.join(anti_join(index, boilerplate), "window_key")
    candidates = (
        selective_hits.select(*DOC_KEY_COLUMNS, "form")
        .distinct()
        .join(semi_join(index, boilerplate), "form")
    )
    return selective_hits.unionByName(
        candidates.join(hits, [*DOC_KEY_COLUMNS, "window_key"])
    )


def _find_boilerplate_windows(index: DataFrame, rules: MatchRules) -> DataFrame:
    """Return the common windows of each ``form`` if together they fall below the match threshold.

    Placeholder-only windows are always included, because they can never match on their own.
    """
    common_keys = aggregate(index, ["window_key"], n="count(*)").filter(
        f"n > {_COMMON_WINDOW_THRESHOLD}"
    )
    slot_only = index.filter(f"n_words = 0 AND keeps = {_NO_SLOTS}")
    positions_sql = (
        "explode(sequence(item_at, item_at + size(item_codes) - 1)) AS position"
    )
    coverage = aggregate(
        semi_join(index, common_keys.drop("n"))
        .unionByName(slot_only)
        .selectExpr("*", positions_sql),
        ["form", "item_tokens"],
        matched_tokens="size(collect_set(position))",
        window_keys="collect_set(window_key)",
    )
    below_threshold = coverage.filter(f"NOT ({_meets_match_threshold(rules)})")
    boilerplate = below_threshold.selectExpr(
        "form", "explode(window_keys) AS window_key"
    )
    return boilerplate.unionByName(slot_only.select("form", "window_key")).distinct()


def _meets_match_threshold(rules: MatchRules) -> str:
    return (
        f"matched_tokens >= least({rules.min_tokens}, {rules.min_share} * item_tokens)"
    )


def _encode_tokens(text: str) -> str:
    """Build SQL to tokenise and encode ``text``. Names start in upper case and end in lower case."""
    type_sql = f"""CASE
        WHEN lower(token) IN ({", ".join(map(repr, NUMBER_WORDS + UNITS))})
            THEN if(lower(token) IN ({", ".join(map(repr, UNITS))}), {_UNIT}, {_NUMBER})
        WHEN token >= '0' AND token < ':' THEN {_NUMBER}
        WHEN token >= 'a' AND token < '{{' THEN {_WORD}
        WHEN token RLIKE r'^\\p{{Lu}}.*\\p{{Ll}}$' THEN {_NAME}
        ELSE {_WORD} END"""
    tokens_sql = f"regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)"
    return f"transform({tokens_sql}, token -> shiftleft(xxhash64(lower(token)), 2) | {type_sql})"


def _explode_windows(encoded: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per window: position ``at``, ``window_codes`` and template ``window_key``."""

    def build_key_sql(width: int) -> str:
        codes = [f"get(codes, at + {offset})" for offset in range(width)]
        template = ", ".join(
            f"if({code} & 3 = {_WORD}, {code}, {code} & 3)" for code in codes
        )
        return f"xxhash64({template})"

    other_columns = [name for name in encoded.columns if name != "codes"]
    # posexplode_outer stops Catalyst from tokenising a second time to check for an empty array.
    positions_sql = "posexplode_outer(codes) AS (at, _)"
    starts = add_columns(encoded, width=explode_distinct_sql(widths)).selectExpr(
        "*", positions_sql
    )
    width_cases = " ".join(
        f"WHEN {width} THEN {build_key_sql(width)}" for width in widths
    )
    return starts.filter("at + width <= size(codes)").selectExpr(
        *other_columns,
        "at",
        "slice(codes, at + 1, width) AS window_codes",
        f"CASE width {width_cases} ELSE 0L END AS window_key",
    )


def _with_value_keys(windows: DataFrame) -> DataFrame:
    """Add rows keyed on slot values for slot-only windows; ``keeps`` says which values are used.

    This handles items such as "Add 3, 4, 5, 6", whose only word comes first and looks like a name.
    """
    keys_sql = f"""if(exists(window_codes, code -> code & 3 = {_WORD}), array(window_key), array(
        window_key,
        xxhash64(window_codes),
        if(window_codes[0] & 3 = {_NAME}, xxhash64(window_key, window_codes[0]), NULL)))"""
    other_columns = [name for name in windows.columns if name != "window_key"]
    exploded = windows.selectExpr(
        *other_columns, f"posexplode({keys_sql}) AS (keeps, window_key)"
    )
    return exploded.filter("window_key IS NOT NULL")


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the window index from the original, lower-case and upper-case text of each item."""
    items = benchmark.selectExpr(
        "item_id",
        "xxhash64(text) AS wording",
        "explode(array(text, lower(text), upper(text))) AS text",
    )
    encoded = items.selectExpr(
        "item_id", "wording", f"{_encode_tokens('text')} AS codes"
    ).distinct()
    encoded = add_columns(encoded, form="xxhash64(codes)", item_tokens="size(codes)")
    widths = list(range(min(rules.shortest_item, rules.window), rules.window + 1))
    windows = _explode_windows(
        encoded.filter(f"item_tokens >= {rules.shortest_item}"), widths
    )
    full_windows = windows.filter(
        f"size(window_codes) = least(item_tokens, {rules.window})"
    )
    is_word = f"int(window_codes[0] & 3 = {_WORD})"
    cumulative_spec = "PARTITION BY item_id, wording, form ORDER BY at"
    with_word_counts = add_columns(
        full_windows,
        n_words=f"size(filter(window_codes, code -> code & 3 = {_WORD}))",
        words_before=f"sum({is_word}) OVER ({cumulative_spec}) - {is_word}",
    )
    index = _with_value_keys(with_word_counts).filter(
        f"keeps != {_FIRST_NAME} OR at = 0"
    )
    return index.withColumnsRenamed({"at": "item_at", "window_codes": "item_codes"})


def _extend_matches(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Keep the hits that qualify on their own or as part of a contiguous run.

    An alignment extended by ambiguous hits is evaluated both with them (``widened``) and without,
    so inconsistent numbers cannot mask a match in the adjacent prose.
    """
    alignment_spec = f"PARTITION BY {', '.join(DOC_KEY_COLUMNS)}, item_id, wording, form, at - item_at"
    is_ambiguous = f"size(item_codes) - n_words > size(item_codes) * {_MAX_SLOT_SHARE}"
    with_run_ids = add_columns(
        hits,
        alone=f"NOT ({is_ambiguous}) OR item_codes = window_codes",
        run=f"item_at - dense_rank() OVER ({alignment_spec} ORDER BY item_at)",
    )
    over_run = f"OVER ({alignment_spec}, run)"
    with_run_stats = add_columns(
        with_run_ids,
        all_alone=f"min(alone) OVER ({alignment_spec})",
        run_tokens=f"max(item_at + size(item_codes)) {over_run} - min(item_at) {over_run}",
        run_words=f"max(words_before + n_words) {over_run} - min(words_before) {over_run}",
        worded=f"max(n_words > 0 OR keeps = {_FIRST_NAME}) {over_run}",
    )
    min_words = rules.window - int(rules.window * _MAX_SLOT_SHARE)
    valid_hits = with_run_stats.filter(
        f"alone OR run_words >= {min_words} OR (worded AND run_tokens = item_tokens)"
    )
    widened_flags = "if(alone AND NOT all_alone, array(false, true), array(NOT alone))"
    return valid_hits.selectExpr(*hits.columns, f"explode({widened_flags}) AS widened")


def _judged(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Aggregate window hits into document-item matches. Array sizes are bounded by item length."""
    match_keys = [*DOC_KEY_COLUMNS, "item_id", "wording"]
    token_pairs = hits.selectExpr(
        *match_keys,
        "form",
        "item_tokens",
        "widened",
        "at - item_at AS shift",
        """inline(transform(item_codes, (code, offset) ->
            struct(item_at + offset AS position, code AS old, window_codes[offset] AS new)))""",
    )
    alignments = aggregate(
        token_pairs,
        [*match_keys, "form", "item_tokens", "widened", "shift"],
        positions="collect_set(position)",
        changed="collect_set(if(old != new, position, NULL))",
        fills=f"collect_set(if(old & 3 != {_WORD}, struct(old, new), NULL))",
    )
    names_sql = f"filter(fills.new, code -> code & 3 = {_NAME})"
    is_consistent = f"""size(array_distinct(fills.old)) = size(fills)
        AND size(array_distinct({names_sql})) = size({names_sql})"""
    is_verbatim = (
        f"size(positions) - size(changed) >= {rules.verbatim_share} * size(positions)"
    )
    coverage = aggregate(
        alignments.filter(f"{is_consistent} OR {is_verbatim}").selectExpr(
            "*", "explode(positions) AS p"
        ),
        [*match_keys, "form", "item_tokens"],
        matched_tokens="size(collect_set(p))",
        changed_slots="max(size(changed))",
    )
    matches = coverage.filter(_meets_match_threshold(rules))
    best_match_sql = "max(struct(matched_tokens, item_tokens, changed_slots))"
    return aggregate(matches, match_keys, best=best_match_sql).select(
        *DOC_KEY_COLUMNS, "item_id", "best.*"
    )
