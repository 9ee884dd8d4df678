"""Conforming operators: column layouts, value recoding, ordered rules and
the lookups that stand for SQL ``UPDATE ... FROM`` statements.

Every lookup reduces its right-hand side to one row per key with a stated
order before joining, so no operator changes the number of left rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.operators.dedup import latest_per_key
from switchboard.operators.joins import left_join_skipping_nulls


def conform_columns(df: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None,
                    ignore_case: bool = True) -> DataFrame:
    """Select ``columns`` in that order, matching source headers ignoring case
    and surrounding spaces; a missing column is added as NULL. When a header
    repeats, the first occurrence is taken."""
    types = types or {}
    first: dict[str, int] = {}
    for i, c in enumerate(df.columns):
        key = c.strip().lower() if ignore_case else c.strip()
        first.setdefault(key, i)
    positional = df.toDF(*[f"__c{i}" for i in range(len(df.columns))])
    out = []
    for name in columns:
        key = name.strip().lower() if ignore_case else name.strip()
        if key in first:
            col = F.col(f"__c{first[key]}")
            out.append((col.cast(types[name]) if name in types else col).alias(name))
        else:
            out.append(F.lit(None).cast(types.get(name, "string")).alias(name))
    return positional.select(*out)


def conform_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename the first ``len(columns)`` columns by position."""
    positional = df.toDF(*[f"__c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"__c{i}").alias(n) for i, n in enumerate(columns)])


def union_sources(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack same-shaped feeds by column name with a literal source tag; duplicates are kept."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def recode_values(df: DataFrame, column: str, aliases: DataFrame, keep_unmatched: bool = True,
                  out: str | None = None) -> DataFrame:
    """Map values of ``column`` to canonical labels through an alias table
    (``value``, ``canonical``), comparing trimmed and upper-cased. Unmatched
    values are kept, or set to NULL. The alias table is a small rule list and
    is reduced to one canonical label per value."""
    key = F.upper(F.trim(F.col(column)))
    rules = aliases.select(F.upper(F.trim("value")).alias("__v"), F.col("canonical").alias("__canon")) \
        .groupBy("__v").agg(F.min("__canon").alias("__canon"))
    j = df.join(F.broadcast(rules), key == F.col("__v"), "left")
    fallback = F.col(column) if keep_unmatched else F.lit(None).cast("string")
    return j.withColumn(out or column, F.coalesce(F.col("__canon"), fallback)).drop("__v", "__canon")


@dataclass(frozen=True)
class Rule:
    """One labelling rule: ``kind`` is 'prefix', 'contains', 'equals' or
    'regex', tested on ``column``; ``since``/``until`` optionally bound the
    date column the rule applies to."""

    label: str
    column: str
    kind: str
    pattern: str
    since: str | None = None
    until: str | None = None


def _rule_condition(rule: Rule, date_col: str | None) -> Column:
    c = F.col(rule.column)
    cond = {"prefix": c.startswith(rule.pattern), "contains": c.contains(rule.pattern),
            "equals": c == rule.pattern, "regex": c.rlike(rule.pattern)}[rule.kind]
    if date_col and rule.since:
        cond = cond & (F.col(date_col) >= F.lit(rule.since).cast("date"))
    if date_col and rule.until:
        cond = cond & (F.col(date_col) <= F.lit(rule.until).cast("date"))
    return F.coalesce(cond, F.lit(False))


def first_match(rules: Sequence[Rule], default: str | None = None, date_col: str | None = None) -> Column:
    """Label of the first rule that matches, folded into one CASE expression."""
    out = F.lit(default).cast("string")
    for rule in reversed(list(rules)):
        out = F.when(_rule_condition(rule, date_col), F.lit(rule.label)).otherwise(out)
    return out


TAX_ID_SHAPE = r"^[0-9]{6,9}-?[0-9kK]$"


def repair_swapped_columns(df: DataFrame, id_col: str, name_col: str, pattern: str = TAX_ID_SHAPE) -> DataFrame:
    """Swap id and name on rows where only the name looks like an id."""
    swapped = F.coalesce(~F.col(id_col).rlike(pattern) & F.col(name_col).rlike(pattern), F.lit(False))
    return df.withColumn("__swap", swapped).select(
        *[F.when(F.col("__swap"), F.col(name_col)).otherwise(F.col(id_col)).alias(c) if c == id_col else
          F.when(F.col("__swap"), F.col(id_col)).otherwise(F.col(name_col)).alias(c) if c == name_col else F.col(c)
          for c in df.columns])


def lookup_enrich(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, values: Sequence[str],
                  order: Sequence[str] | None = None, prefix: str = "") -> DataFrame:
    """Left join that never adds rows: the lookup is reduced to one row per
    key (the greatest ``order``, else any fixed choice), comparing keys
    without case and trailing spaces."""
    cols = [right_key, *values]
    one = latest_per_key(lookup.select(*cols, *(order or [])).withColumn("__k", F.upper(F.rtrim(right_key))),
                         ["__k"], list(order or values))
    one = one.select("__k", *[F.col(v).alias(f"{prefix}{v}") for v in values])
    return df.join(one, F.upper(F.rtrim(F.col(left_key))) == F.col("__k"), "left").drop("__k")


def lookup_override(df: DataFrame, corrections: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` only where the correction table has a value for the key."""
    one = corrections.groupBy(key).agg(*[F.max(c).alias(f"__new_{c}") for c in columns])
    j = df.join(one, key, "left")
    return j.select(*[F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
                      for c in df.columns])


def lookup_with_fallback(events: DataFrame, history: DataFrame, key: str, day: str, valid_from: str,
                         valid_to: str, values: Sequence[str], match: str | None = None) -> DataFrame:
    """Attach the version of ``key`` valid on the event day (see
    ``validity_join``); when none is valid, the key's latest version. ``match``
    names a column that tells which it was: VALID, LATEST or NONE."""
    order = F.struct(_newest_first(valid_from), *values)
    latest = history.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("__latest"))
    found = _valid_versions(events, history, key, day, valid_from, valid_to, values).join(latest, key, "left")
    kind = F.when(F.col("__v").isNotNull(), "VALID").when(F.col("__latest").isNotNull(), "LATEST").otherwise("NONE")
    best = found.select(key, day, F.coalesce("__v", "__latest").alias("__best"), kind.alias("__match"))
    j = left_join_skipping_nulls(events, best, [key, day])
    label = [F.coalesce("__match", F.lit("NONE")).alias(match)] if match else []
    return j.select(*events.columns, *[F.col(f"__best.{v}").alias(v) for v in values], *label)


def either_key_join(events: DataFrame, dimension: DataFrame, id_pair: tuple[str, str], name_pair: tuple[str, str],
                    values: Sequence[str], order: str) -> DataFrame:
    """Match on id OR name without a nested loop: two equi-joins, unioned,
    then one row per event (id matches first, then the smallest ``order``).
    ``events`` must carry a unique ``__event_id``."""
    (e_id, d_id), (e_name, d_name) = id_pair, name_pair
    d = dimension.select(F.col(d_id).alias("__did"), F.col(d_name).alias("__dname"), order, *values)
    by_id = events.select("__event_id", e_id).join(d, F.col(e_id) == F.col("__did")) \
        .select("__event_id", F.lit(0).alias("__rank"), order, *values)
    by_name = events.select("__event_id", e_name).join(d, F.col(e_name) == F.col("__dname")) \
        .select("__event_id", F.lit(1).alias("__rank"), order, *values)
    best = by_id.unionByName(by_name).groupBy("__event_id").agg(
        F.min(F.struct("__rank", order, *values)).alias("__b"))
    return events.join(best, "__event_id", "left").select(*events.columns, *[F.col(f"__b.{v}").alias(v)
                                                                            for v in values])


def scd1_dimension(dimension: DataFrame | None, master: DataFrame, facts: DataFrame, key: str,
                   attributes: Sequence[str], master_order: str, fact_order: str) -> DataFrame:
    """Type-1 dimension: each member's attributes from its latest master row;
    members seen only in facts take their latest fact. Surrogate ``key``s of
    existing members are kept (``dimension`` holds ``member``, ``key``)."""
    m = master.select(F.col(key).alias("member"), F.lit(0).alias("__prio"), F.col(master_order).alias("__o"),
                      *attributes)
    f = facts.select(F.col(key).alias("member"), F.lit(1).alias("__prio"), F.col(fact_order).alias("__o"),
                     *attributes)
    both = m.unionByName(f).withColumn("__p", -F.col("__prio"))
    best = latest_per_key(both, ["member"], ["__p", "__o"]).select("member", *attributes)
    if dimension is None:
        return best
    return best.join(dimension.select("member", "key"), "member", "left")


def period_of(col: Column | str) -> Column:
    """yyyyMM as an integer from a number, text or timestamp column; NULL when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return (F.when(text.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), text.cast("int"))
             .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                   F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2)).cast("int")))


def period_filter(df: DataFrame, col: str, period: int, onward: bool = False) -> DataFrame:
    """Rows at ``period`` (or from it onward); unreadable periods drop out."""
    p = period_of(col)
    return df.filter(p >= period if onward else p == period)


def _newest_first(moment: str) -> Column:
    return (-F.unix_micros(F.col(moment).cast("timestamp"))).alias("__newest")


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _valid_versions(events: DataFrame, history: DataFrame, key: str, day: str, valid_from: str, valid_to: str,
                    values: Sequence[str]) -> DataFrame:
    """Distinct (``key``, ``day``) of the events with the version valid then in ``__v`` (NULL if none).

    Versions are dealt out to the months they cover, so that the join runs on
    (key, month) and a key with very many events or versions is not one task.
    """
    asked = events.filter(F.col(key).isNotNull()).select(key, day).distinct()
    first, last = asked.agg(F.min(_month(F.col(day))), F.max(_month(F.col(day)))).first()
    since = F.greatest(_month(F.col(valid_from)), F.lit(first).cast("int"))
    until = F.least(F.coalesce(_month(F.col(valid_to)), F.lit(last).cast("int")), F.lit(last).cast("int"))
    spans = history.filter(since <= until).select(
        F.col(key).alias("__k"), F.explode(F.sequence(since, until)).alias("__m"), F.col(valid_from).alias("__from"),
        F.col(valid_to).alias("__to"), F.struct(_newest_first(valid_from), *values).alias("__v"))
    held = F.col(day).between(F.col("__from"), F.coalesce("__to", day))
    return (asked.withColumn("__month", _month(F.col(day)))
            .join(spans, (F.col(key) == F.col("__k")) & (F.col("__month") == F.col("__m")) & held, "left")
            .groupBy(key, day).agg(F.min("__v").alias("__v")))


def validity_join(events: DataFrame, history: DataFrame, key: str, day: str, valid_from: str, valid_to: str,
                  values: Sequence[str], missing: str | None = "") -> DataFrame:
    """Attach the history version whose inclusive [valid_from, valid_to]
    (NULL end open) holds the event day; no match gives ``missing``. One row
    per event row: of overlapping versions the latest start counts, then the
    smallest values."""
    best = _valid_versions(events, history, key, day, valid_from, valid_to, values)
    j = left_join_skipping_nulls(events, best, [key, day])
    fill = (lambda c: F.coalesce(c, F.lit(missing))) if missing is not None else (lambda c: c)
    return j.select(*events.columns, *[fill(F.col(f"__v.{v}")).alias(v) for v in values])


def exists_flag(df: DataFrame, members: DataFrame, key: str, out: str, labels=("SI", "NO")) -> DataFrame:
    """Yes/no column telling whether the row's key is in ``members``."""
    m = members.select(F.col(key).alias("__m")).distinct().withColumn("__in", F.lit(True))
    j = df.join(m, F.col(key) == F.col("__m"), "left")
    return j.withColumn(out, F.when(F.col("__in"), F.lit(labels[0])).otherwise(F.lit(labels[1]))) \
        .drop("__m", "__in")


def unambiguous_mapping(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys with exactly one distinct non-empty value, with that value."""
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull() & (F.trim(F.col(value)) != ""))
    return rows.groupBy(key).agg(F.countDistinct(value).alias("__n"), F.min(value).alias(value)) \
        .filter(F.col("__n") == 1).drop("__n")


#: Most rows of a rule table that is turned into an expression.
MOST_RULES = 1000


def band_of(df: DataFrame, value: Column, bands: DataFrame, low: str, high: str, columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the band whose [low, high) holds ``value`` (NULL bounds are open); NULL outside all bands.

    Bands are a short rule list and become part of the plan; of overlapping ones
    the highest counts. More than ``MOST_RULES`` of them are refused.
    """
    rules = bands.select(F.col(low).cast("double").alias("low"), F.col(high).cast("double").alias("high"), *columns).limit(MOST_RULES + 1).collect()
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} bands")
    rules = sorted(rules, key=lambda r: float("-inf") if r["low"] is None else r["low"])
    found = {c: F.lit(None).cast(bands.schema[c].dataType) for c in columns}
    for r in rules:
        inside = value.isNotNull()
        inside = inside if r["low"] is None else inside & (value >= r["low"])
        inside = inside if r["high"] is None else inside & (value < r["high"])
        found = {c: F.when(inside, F.lit(r[c])).otherwise(old) for c, old in found.items()}
    return df.withColumns({c: f for c, f in found.items()})


def lookup_roles(df: DataFrame, people: DataFrame, name: str, value: str, roles: dict[str, str]) -> DataFrame:
    """Attach ``value`` of the person named in each role column (``roles``: column -> new column).

    Each distinct combination of names is looked up once, for all roles in one
    join; names compare without outer spaces and case, and of several persons
    of one name the smallest value counts.
    """
    columns = list(roles)
    key = F.upper(F.trim(F.col("__name")))
    known = people.groupBy(F.upper(F.trim(F.col(name))).alias("__key")).agg(F.min(value).alias("__value"))
    combos = df.select(*columns).distinct()
    each = combos.select(*columns, F.explode(F.array(*[F.struct(F.lit(c).alias("r"), F.col(c).alias("n")) for c in columns])).alias("e"))
    each = each.select(*columns, F.col("e.r").alias("__role"), F.col("e.n").alias("__name")).withColumn("__key", key).join(known, "__key", "left")
    found = each.groupBy(*columns).agg(*[F.max(F.when(F.col("__role") == c, F.col("__value"))).alias(out) for c, out in roles.items()])
    found = found.toDF(*[f"__k_{c}" for c in columns], *roles.values())
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"__k_{c}"))
    return df.join(found, same, "left").drop(*[f"__k_{c}" for c in columns])
