"""Scrape request lists from seed lists (CSV rows of clinics to scrape).

A seed list is a DataFrame with a unique ``row_index`` (1-based file order)
and string cells. Header aliases are matched against the schema once, on the
driver; every row is then resolved by column expressions. A row's position is
its rank by ``row_index``, computed exactly without a one-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import fields as FD
from reviewlake.functions import text as TX
from reviewlake.operators.ordinals import first_k_with_ordinal, with_ordinal

ROW_INDEX = "row_index"


def cell_columns(seed: DataFrame) -> list[str]:
    """Cell columns in table order: every column but ``row_index``."""
    return [c for c in seed.columns if c != ROW_INDEX]


def match_alias(columns: list[str], alias: str) -> str | None:
    """The column named exactly ``alias``, else the first equal to it ignoring case."""
    if alias in columns:
        return alias
    folded = alias.casefold()
    for c in columns:
        if c.casefold() == folded:
            return c
    return None


def lookup(seed: DataFrame, aliases: list[str]) -> Column:
    """First non-empty cell over the aliases, trimmed; '' when none.

    White space counts as content, so a whitespace-only cell ends the search
    and yields ''.
    """
    cols = cell_columns(seed)
    matched = [m for m in (match_alias(cols, a) for a in aliases) if m is not None]
    if not matched:
        return F.lit("")
    first = F.coalesce(*[F.nullif(F.col(f"`{m}`"), F.lit("")) for m in matched])
    return F.coalesce(TX.utrim(first), F.lit(""))


def detect_fid(seed: DataFrame) -> Column:
    """First cell (column order) that, trimmed, wholly matches a place FID; NULL if none."""
    candidates = []
    for c in cell_columns(seed):
        trimmed = TX.utrim(F.col(f"`{c}`"))
        candidates.append(F.when(trimmed.rlike(FD.FID_PATTERN), trimmed))
    return F.coalesce(*candidates) if candidates else F.lit(None).cast("string")


def flag_passes(seed: DataFrame, flag_column: str = FD.SEED_FLAG_COLUMN) -> Column:
    """The flag cell (exact column name), trimmed, is non-empty; a missing column fails all."""
    if not flag_column:
        return F.lit(True)
    if flag_column not in seed.columns:
        return F.lit(False)
    return ~TX.is_blank(F.col(f"`{flag_column}`"))


def filter_seed_rows(seed: DataFrame, flag_column: str = FD.SEED_FLAG_COLUMN) -> DataFrame:
    """Seed rows marked for scraping by a non-blank flag cell."""
    return seed.filter(flag_passes(seed, flag_column))


def with_position(seed: DataFrame, name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row by ``row_index``."""
    return with_ordinal(seed, [F.col(ROW_INDEX).asc()], name)


def batch_start_row(batch: int, rows_per_batch: int = FD.DEFAULT_ROWS_PER_BATCH) -> int:
    """First position of a 1-based batch of ``rows_per_batch`` rows."""
    if batch < 1 or rows_per_batch < 1:
        raise ValueError("batch and rows_per_batch must be at least 1")
    return (batch - 1) * rows_per_batch + 1


def check_range(start_row: int, row_limit: int | None) -> None:
    """Refuse a range that starts before the first row or holds none."""
    if start_row < 1 or (row_limit is not None and row_limit < 1):
        raise ValueError("start_row and row_limit must be at least 1")


def slice_seed(seed: DataFrame, start_row: int = 1, row_limit: int | None = None) -> DataFrame:
    """Rows at positions ``start_row`` .. ``start_row + row_limit - 1``, before any filter."""
    check_range(start_row, row_limit)
    ranked = with_position(seed, "_pos").filter(F.col("_pos") >= start_row)
    if row_limit is not None:
        ranked = ranked.filter(F.col("_pos") < start_row + row_limit)
    return ranked.drop("_pos")


def resolve_seed_columns(seed: DataFrame) -> DataFrame:
    """Each row's URL, facility id, FID and address across header aliases ('' when none)."""
    return seed.select(
        ROW_INDEX,
        lookup(seed, FD.SEED_URL_ALIASES).alias("url"),
        lookup(seed, FD.SEED_FACILITY_ID_ALIASES).alias("facility_id"),
        lookup(seed, FD.SEED_FID_ALIASES).alias("fid"),
        lookup(seed, FD.SEED_ADDRESS_ALIASES).alias("address"),
    )


def detect_seed_fids(seed: DataFrame) -> DataFrame:
    """Each row's first whole-cell FID, searched across all cells."""
    return seed.select(ROW_INDEX, detect_fid(seed).alias("fid"))


def _review_fields(seed: DataFrame) -> list[Column]:
    fid = F.coalesce(F.nullif(lookup(seed, FD.SEED_FID_ALIASES), F.lit("")), detect_fid(seed))
    return [
        lookup(seed, FD.SEED_URL_ALIASES).alias("url"),
        F.nullif(lookup(seed, FD.SEED_FACILITY_ID_ALIASES), F.lit("")).alias("facility_id"),
        F.nullif(fid, F.lit("")).alias("fid"),
    ]


def fid_review_url(url: Column, fid: Column) -> Column:
    """The URL, or where it is empty the review URL of a place FID, which is inserted as found; '' with neither."""
    prefix, suffix = FD.FID_REVIEW_URL_TEMPLATE.split("{fid}")
    return F.when(url != "", url).otherwise(F.coalesce(F.concat(F.lit(prefix), fid, F.lit(suffix)), F.lit("")))


def build_review_requests(
    seed: DataFrame,
    workflow_type: str = "reviews_sequential",
    days_back: int = FD.DEFAULT_DAYS_BACK,
    skip_column: str = FD.SEED_FLAG_COLUMN,
) -> DataFrame:
    """Review scrape requests: row_index, url, days_limit, facility_id, fid.

    Flagged rows with a URL become requests. In mode ``reviews`` a row without
    a URL but with a FID gets the FID review URL (FID inserted as found).
    """
    if workflow_type not in FD.REVIEW_WORKFLOWS:
        raise ValueError(f"unknown review workflow: {workflow_type}")
    if days_back < 1:
        raise ValueError("days_back must be at least 1")
    rows = seed.filter(flag_passes(seed, skip_column)).select(ROW_INDEX, *_review_fields(seed))
    url = F.col("url")
    if workflow_type == "reviews":
        url = fid_review_url(url, F.col("fid"))
    return rows.select(
        ROW_INDEX, url.alias("url"), F.lit(days_back).alias("days_limit"), "facility_id", "fid"
    ).filter(F.col("url") != "")


def build_facility_searches(
    seed: DataFrame, query: str = FD.DEFAULT_SEARCH_QUERY, skip_column: str = FD.SEED_FLAG_COLUMN
) -> DataFrame:
    """Map search requests from each flagged row's address plus a search term."""
    address = lookup(seed, FD.SEED_ADDRESS_ALIASES)
    text = F.concat_ws(" ", F.nullif(address, F.lit("")), F.nullif(F.lit(query.strip()), F.lit("")))
    prefix, suffix = FD.MAP_SEARCH_URL_TEMPLATE.split("{query}")
    rows = seed.filter(flag_passes(seed, skip_column)).select(ROW_INDEX, text.alias("_text"))
    return rows.filter(F.col("_text") != "").select(
        ROW_INDEX, F.concat(F.lit(prefix), TX.form_encode(F.col("_text")), F.lit(suffix)).alias("url")
    )


def build_serp_requests(
    seed: DataFrame, skip_column: str = FD.SEED_FLAG_COLUMN, start_row: int = 1, row_limit: int | None = None,
) -> DataFrame:
    """Relevance-rank requests keeping each row's position in the whole list as ``index``.

    ``start_row`` and ``row_limit`` take a range of the list, for a later batch.
    """
    check_range(start_row, row_limit)
    url = lookup(seed, FD.SEED_URL_ALIASES)
    fid = lookup(seed, FD.SEED_SERP_FACILITY_ID_ALIASES)
    rows = seed.select(
        ROW_INDEX, flag_passes(seed, skip_column).alias("_flag"), url.alias("url"),
        F.when(fid != "", fid).otherwise(url).alias("facility_id"),
    )
    ranked = with_position(rows, "index").filter(F.col("index") >= start_row)
    if row_limit is not None:
        ranked = ranked.filter(F.col("index") < start_row + row_limit)
    return ranked.filter(F.col("_flag") & (F.col("url") != "")).select("index", "url", "facility_id")


def with_batch(requests: DataFrame, rows_per_batch: int = FD.DEFAULT_ROWS_PER_BATCH) -> DataFrame:
    """Relevance-rank requests with the ``batch`` (from 1) of seed rows that their ``index`` falls into."""
    if rows_per_batch < 1:
        raise ValueError("rows_per_batch must be at least 1")
    batch = F.floor((F.col("index") - 1) / rows_per_batch) + 1
    return requests.select(batch.cast("bigint").alias("batch"), "index", "url", "facility_id")


def seed_duplicates(seed: DataFrame, key_column: str = "id") -> DataFrame:
    """Clinic keys (trimmed id cell) listed on more than one seed row.

    The output row itself lists every row index of its key, so the list is
    bounded by what the report must show.
    """
    keyed = seed.select(TX.utrim(F.col(key_column)).alias("clinic_key"), ROW_INDEX).filter(
        F.col("clinic_key").isNotNull() & (F.col("clinic_key") != "")
    )
    grouped = keyed.groupBy("clinic_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(ROW_INDEX).alias("first_row_index"),
        F.sort_array(F.collect_list(ROW_INDEX)).alias("row_indexes"),
    )
    return grouped.filter(F.col("row_count") > 1)


def seed_scrape_coverage(seed: DataFrame, fact: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """Per seed row: whether its clinic has current reviews, how many, and the latest date.

    Facts are aggregated per facility first; each seed row's distinct ids are
    joined to those per-facility totals, so a fact row counts once per seed row.
    """
    id_columns = id_columns or ["facility_id", "id", "gid", "fid"]
    ids = F.array_distinct(F.filter(
        F.array(*[TX.utrim(F.col(c)) for c in id_columns if c in seed.columns]),
        lambda x: x.isNotNull() & (x != ""),
    ))
    seed_ids = seed.select(ROW_INDEX, F.explode(ids).alias("facility_id"))
    per_facility = fact.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("review_date").alias("_latest")
    )
    matched = seed_ids.join(per_facility, "facility_id").groupBy(ROW_INDEX).agg(
        F.sum("_n").alias("_n"), F.max("_latest").alias("_latest")
    )
    out = seed.select(ROW_INDEX).join(matched, ROW_INDEX, "left")
    count = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select(
        ROW_INDEX, (count > 0).alias("matched"), count.alias("review_count"),
        F.col("_latest").alias("latest_review_date"),
    )


def validate_seed_list(
    seed: DataFrame,
    workflow_type: str = "reviews",
    days_back: int = FD.DEFAULT_DAYS_BACK,
    skip_column: str = FD.SEED_FLAG_COLUMN,
    start_row: int = 1,
    row_limit: int | None = None,
    query: str = "",
) -> DataFrame:
    """One-row readiness report of a seed list, or the first reason it cannot run.

    Counts come from one aggregate over the selected rows; the FID probe looks
    at the first rows only, through a bounded top-k.
    """
    cols = cell_columns(seed)
    if workflow_type == "reviews":
        required = FD.SEED_URL_ALIASES + FD.SEED_FID_ALIASES
    elif workflow_type in FD.REVIEW_WORKFLOWS:
        required = FD.SEED_URL_ALIASES
    else:
        required = FD.SEED_ADDRESS_ALIASES
    present = [a for a in required if any(c.casefold() == a.casefold() for c in cols)]
    has_flag = (not skip_column) or any(c.casefold() == skip_column.casefold() for c in cols)

    selected = slice_seed(seed, start_row, row_limit) if (start_row != 1 or row_limit is not None) else seed
    if workflow_type in FD.REVIEW_WORKFLOWS:
        items = build_review_requests(selected, workflow_type, days_back, skip_column)
    else:
        items = build_facility_searches(selected, query or FD.DEFAULT_SEARCH_QUERY, skip_column)
    probe = first_k_with_ordinal(seed, [F.col(ROW_INDEX).asc()], FD.FID_PROBE_ROWS, "_p")
    fid_probe = probe.agg(F.count_if(detect_fid(seed).isNotNull()).alias("fid_cells"))

    totals = seed.agg(F.count(F.lit(1)).alias("total_rows"))
    chosen = selected.agg(F.count(F.lit(1)).alias("selected_rows"))
    item_count = items.agg(F.count(F.lit(1)).alias("item_count"))
    report = _one_row(totals, chosen, item_count, fid_probe)
    fid_ok = F.lit(workflow_type == "reviews") & (F.col("fid_cells") > 0)
    error = (
        F.when(F.lit(not has_flag and workflow_type in FD.REVIEW_WORKFLOWS), F.lit("missing_skip_column"))
        .when(F.lit(not present) & ~fid_ok, F.lit("missing_required_column"))
        .when(F.col("selected_rows") == 0, F.lit("empty_range"))
        .when(F.col("item_count") == 0, F.lit("no_items"))
    )
    return report.select(
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("selected_rows").cast("bigint").alias("selected_rows"),
        F.col("item_count").cast("bigint").alias("item_count"),
        F.array(*[F.lit(a) for a in required]).alias("required_any_columns"),
        F.array(*[F.lit(a) for a in present]).cast("array<string>").alias("present_columns"),
        error.isNull().alias("ok"),
        error.alias("error"),
    )


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side without a join."""
    from functools import reduce

    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def plan_seed_batches(
    seed: DataFrame, rows_per_batch: int = FD.DEFAULT_ROWS_PER_BATCH,
    workflow_type: str = "reviews_sequential", skip_column: str = FD.SEED_FLAG_COLUMN,
) -> DataFrame:
    """Fixed-size position batches with their row range, rows and request counts."""
    if rows_per_batch < 1:
        raise ValueError("rows_per_batch must be at least 1")
    items = build_review_requests(seed, workflow_type, skip_column=skip_column).select(
        ROW_INDEX, F.lit(True).alias("_item")
    )
    ranked = with_position(seed.select(ROW_INDEX), "position").join(items, ROW_INDEX, "left")
    batch = (F.floor((F.col("position") - 1) / rows_per_batch) + 1).cast("bigint")
    return ranked.groupBy(batch.alias("batch")).agg(
        F.min("position").alias("start_row"),
        F.max("position").alias("end_row"),
        F.count(F.lit(1)).alias("selected_rows"),
        F.count_if(F.coalesce(F.col("_item"), F.lit(False))).alias("item_count"),
    )
