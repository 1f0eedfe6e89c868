"""Match web page captures against the blocklists and allowlists in effect at fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    row_number,
    sequence,
    size,
    split,
    struct,
)

from payloom.operators.lookup import LookupTable
from payloom.operators.ranking import with_running_total
from payloom.scratch import materialize_with_metrics

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# An optional scheme and userinfo, then the host, an optional port and the path.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_ENTRY_KEY_COLUMNS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into the intervals in which each pattern was blocked or allowed.

    An entry has ``list_name``, a ``pattern`` (a domain with an optional path), an ``action``
    (block, allow or remove), ``dated_at`` and optionally ``expires_at``. It is valid from its date
    until the list's next entry for that pattern or until it expires, whichever comes first:
    ``valid_from <= time < valid_to``, where a null ``valid_to`` means it is still in effect.

    For entries with the same date, remove takes precedence over allow, and allow over block.
    Remaining ties are broken by latest expiry. Entries without a list, host, date or known action
    are ignored.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    priority = array_position(lit([BLOCK, ALLOW, REMOVE]), lower("action"))
    normalized = entries.select(
        "list_name",
        _build_url_pattern(
            _extract_host_labels(col("pattern")), _extract_path_segments(col("pattern"))
        ).alias("pattern"),
        col("dated_at").cast("timestamp").alias("valid_from"),
        struct(
            priority.alias("strength"),
            expiry.isNull().alias("lasting"),
            expiry.cast("timestamp").alias("expires_at"),
            lower("action").alias("action"),
        ).alias("entry"),
    )
    valid_entries = normalized.dropna().where(
        (col("entry.strength") > 0) & col("pattern").rlike("^[^/]")
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*_ENTRY_KEY_COLUMNS).orderBy("valid_from")
    )
    return (
        valid_entries.groupBy(*_ENTRY_KEY_COLUMNS, "valid_from")
        .agg(F.max("entry").alias("entry"))
        .select(
            *_ENTRY_KEY_COLUMNS,
            "entry.action",
            "valid_from",
            least(next_valid_from, "entry.expires_at").alias("valid_to"),
        )
        .where(
            (col("action") != REMOVE) & _is_before(col("valid_from"), col("valid_to"))
        )
    )


def flag_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag to every capture (``page_id``, ``url``, ``fetched_at``).

    A pattern matches its domain and subdomains, and its path is a prefix match on whole segments.
    Case, scheme, port, query and fragment are ignored. The most specific entry in effect at fetch
    time applies: longest domain, then longest path, then allow over block. Its ``list_name``,
    ``pattern``, ``action`` and ``valid_from`` are added, or nulls if no entry matches.

    Captures with a null URL or fetch time match nothing. Duplicate rows are preserved.
    """
    captures = captures.select("page_id", "url", col("fetched_at").cast("timestamp"))
    version = row_number().over(
        Window.partitionBy(*_ENTRY_KEY_COLUMNS).orderBy("valid_from")
    )
    versions, metrics = materialize_with_metrics(
        intervals.withColumns(
            {
                "version": version.cast("bigint"),
                "labels": size(_extract_host_labels(col("pattern"))),
                "segments": size(_extract_path_segments(col("pattern"))),
            }
        ),
        labels=F.max("labels"),
        segments=F.max("segments"),
    )
    fetches = captures.select("url", "fetched_at").dropna().distinct()
    candidates = _explode_matching_patterns(
        fetches, metrics["labels"] or 1, metrics["segments"] or 0
    )
    lists_by_pattern = versions.groupBy("pattern").agg(
        collect_set("list_name").alias("lists")
    )
    probes = LookupTable.of(lists_by_pattern, "pattern").join(candidates, "inner")
    probes = probes.select(
        "url", "fetched_at", explode("lists").alias("list_name"), "pattern"
    )

    active_matches = _as_of_join(probes, versions).where(
        _is_before(col("fetched_at"), col("valid_to"))
    )
    entry_columns = [*_ENTRY_KEY_COLUMNS, "action", "valid_from"]
    is_allow = (col("action") == ALLOW).alias("allows")
    precedence = struct("labels", "segments", is_allow, *entry_columns)
    best_matches = active_matches.groupBy("url", "fetched_at").agg(
        F.max(precedence).alias("entry")
    )
    decisions = best_matches.select(
        "url", "fetched_at", *(f"entry.{name}" for name in entry_columns)
    )
    joined = LookupTable.of(decisions, "url", "fetched_at").join(captures)
    blocked = col("action").eqNullSafe(BLOCK).alias("blocked")
    return joined.select(*captures.columns, blocked, *entry_columns)


def _as_of_join(probes: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each probe to its entry's latest interval that started at or before the fetch time.

    Probes and interval starts are sorted into one range-partitioned timeline, where the running
    count of starts gives each probe's version number. Each probe therefore joins to one interval
    however often its entry changed, and even a host with a third of all captures causes no skew.
    """
    starts = versions.select(
        *_ENTRY_KEY_COLUMNS, col("valid_from").alias("fetched_at"), lit(1).alias("n")
    )
    timeline = starts.unionByName(
        probes.withColumn("n", lit(0)), allowMissingColumns=True
    )
    running_counts = with_running_total(
        timeline, ["fetched_at", desc("n"), "url"], _ENTRY_KEY_COLUMNS, "n"
    )
    versioned_probes = running_counts.where(col("n") == 0).select(
        *probes.columns, col("before").alias("version")
    )
    return LookupTable.of(versions, *_ENTRY_KEY_COLUMNS, "version").join(
        versioned_probes, "inner"
    )


def _explode_matching_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each fetch into one row per matching pattern, up to the given domain and path depth."""
    labels = col("labels")
    segments = col("segments")
    domain_lengths = sequence(lit(1), least(size(labels), lit(max_labels)))
    path_lengths = sequence(lit(0), least(size(segments), lit(max_segments)))
    domain = F.slice(labels, -col("domain_length"), col("domain_length"))
    path = F.slice(segments, 1, col("path_length"))
    return (
        fetches.withColumns(
            {
                "labels": _extract_host_labels(col("url")),
                "segments": _extract_path_segments(col("url")),
            }
        )
        .where(size(labels) > 0)
        .withColumn("domain_length", explode(domain_lengths))
        .withColumn("path_length", explode(path_lengths))
        .select(*fetches.columns, _build_url_pattern(domain, path).alias("pattern"))
    )


def _extract_host_labels(url: Column) -> Column:
    return array_remove(split(regexp_extract(lower(url), _URL_PATTERN, 1), r"\."), "")


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(lower(url), _URL_PATTERN, 2), "/"), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _is_before(time: Column, end: Column) -> Column:
    return end.isNull() | (time < end)
