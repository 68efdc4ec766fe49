"""After-sales service tests: repeat repairs on one unit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def repeat_repairs(claims: DataFrame, unit: str = "serial", day: str = "repair_date", job: str = "job_id",
                   keys: Sequence[str] = (), days: int = 90) -> DataFrame:
    """Gap to the previous job on the same unit (and optionally same centre, part, defect...).

    ``repeat``: the gap is at most ``days`` (inclusive); ``before_repeat``: the next job on
    the unit is a repeat. Jobs of a unit are ordered by date, then job id.
    """
    w = Window.partitionBy(unit, *keys).orderBy(day, job)
    prev_day = F.lag(day).over(w)
    next_day = F.lead(day).over(w)
    gap = F.datediff(F.col(day), prev_day)
    next_gap = F.datediff(next_day, F.col(day))
    return (claims.withColumn("previous_job", F.lag(job).over(w))
            .withColumn("gap_days", gap)
            .withColumn("repeat", F.coalesce(gap <= days, F.lit(False)))
            .withColumn("before_repeat", F.coalesce(next_gap <= days, F.lit(False))))


TURNAROUND_BANDS = (1, 10, 20, 30, 60, 90, 180, 365)


def _day_band(days, limits=TURNAROUND_BANDS):
    expr, lower = None, 0
    for limit in limits:
        label = f"{lower}-{limit}"
        expr = F.when(days <= limit, F.lit(label)) if expr is None else expr.when(days <= limit, F.lit(label))
        lower = limit + 1
    return F.when(days.isNull(), F.lit(None)).otherwise(expr.otherwise(F.lit(f">{limits[-1]}")))


def repair_turnaround(claims: Sequence[DataFrame], stages: Sequence[tuple[str, str, str]],
                      key: Sequence[str] = ("region", "job_id")) -> DataFrame:
    """Regional claim tables stacked by column name, and each stage gap in absolute days, banded.

    ``stages`` lists (stage name, start date column, end date column). One row per claim
    and stage.
    """
    out = claims[0]
    for c in claims[1:]:
        out = out.unionByName(c, allowMissingColumns=True)
    rows = [F.struct(F.lit(name).alias("stage"), F.abs(F.datediff(F.col(end), F.col(start))).alias("days"))
            for name, start, end in stages]
    long = out.select(*key, F.inline(F.array(*rows)))
    return long.withColumn("band", _day_band(F.col("days")))


def suspicious_claims(claims: DataFrame, serial: str = "serial", country: str = "country",
                      in_warranty: str = "in_warranty", maker_pays: str = "maker_pays",
                      parts: Sequence[str] = ("labour_cost", "parts_cost"), total: str = "total_cost",
                      serial_lengths: Sequence[int] = (7, 15)) -> DataFrame:
    """Claims with red flags: out-of-warranty jobs the maker pays for, junk serials, serial
    lengths other than the allowed ones, serials claimed in several countries, and cost
    shares above the claim total. The country count is an aggregate per serial joined back.
    """
    s = F.trim(F.col(serial))
    junk = (s.isNull() | (s == "") | s.rlike(r"[^A-Za-z0-9]") | s.rlike(r"^(.)\1*$") | s.rlike(r"^0+$"))
    countries = claims.groupBy(serial).agg(F.count_distinct(country).alias("_countries"))
    share = F.lit(0)
    for p in parts:
        share = share + F.coalesce(F.col(p), F.lit(0))
    flagged = (claims.join(countries, serial, "left")
               .withColumn("out_of_warranty_paid", ~F.coalesce(F.col(in_warranty), F.lit(True))
                           & F.coalesce(F.col(maker_pays), F.lit(False)))
               .withColumn("junk_serial", F.coalesce(junk, F.lit(True)))
               .withColumn("bad_serial_length", ~F.coalesce(F.length(s).isin(list(serial_lengths)), F.lit(False)))
               .withColumn("several_countries", F.coalesce(F.col("_countries") > 1, F.lit(False)))
               .withColumn("shares_above_total", share > F.coalesce(F.col(total), F.lit(0)))
               .drop("_countries"))
    flags = ["out_of_warranty_paid", "junk_serial", "bad_serial_length", "several_countries", "shares_above_total"]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    return flagged.withColumn("suspicious", any_flag)


def part_usage(parts: DataFrame, part: str = "part_code", job: str = "job_id", unit: str = "serial",
               cost: str = "cost", suffix: str = r"-[A-Z0-9]{1,3}$") -> DataFrame:
    """Jobs and cost per part code and per part without its variant suffix, and the most
    jobs one unit needed that part (two-level aggregate, no window over a part)."""
    p = parts.withColumn("base_part", F.regexp_replace(F.col(part), suffix, ""))
    by_code = p.groupBy(part, "base_part").agg(F.count_distinct(job).alias("jobs"), F.sum(cost).alias("cost"))
    by_base = p.groupBy("base_part").agg(F.count_distinct(job).alias("base_jobs"), F.sum(cost).alias("base_cost"))
    per_unit = (p.groupBy("base_part", unit).agg(F.count_distinct(job).alias("_n"))
                .groupBy("base_part").agg(F.max("_n").alias("most_jobs_one_unit")))
    return by_code.join(by_base, "base_part").join(per_unit, "base_part")
