"""When outlets reported without a long break, and when most of a district was silent at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.operators.outlets import with_district

MAX_GAP_DAYS = 21


def reporting_spells(dates: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    """The longest runs of each outlet's dates in which no two neighbours are more than ``max_gap`` days apart.

    ``dates`` has one row per outlet with the distinct ``dates`` on which it reported.
    """
    days = dates.select("outlet_id", F.explode("dates").alias("day"))
    in_order = Window.partitionBy("outlet_id").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > max_gap, F.lit(True)).cast("int")
    numbered = days.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(in_order))
    return numbered.groupBy("outlet_id", "_spell").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count(F.lit(1)).alias("n_dates")
    ).drop("_spell")


def silence_peaks(spells: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district, the greatest number of outlets silent on one date and the longest time that it lasted.

    An outlet is silent between two of its spells. Its silences add one where they begin and take one off where
    they end; summed in order of dates, these changes give the number of silent outlets on every date.
    """
    in_order = Window.partitionBy("outlet_id").orderBy("first_date")
    silent = with_district(spells.withColumn("_next", F.lead("first_date").over(in_order)), districts)
    outlets = silent.groupBy("district").agg(F.count_if(F.col("_next").isNull()).alias("n_outlets"))
    change = lambda day, by: F.struct(day.alias("day"), F.lit(by).alias("change"))
    both_ends = F.array(change(F.date_add("last_date", 1), 1), change(F.col("_next"), -1))
    changes = silent.where("_next is not null").select("district", F.inline(both_ends))
    by_day = Window.partitionBy("district").orderBy("day")
    levels = (
        changes.groupBy("district", "day")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .select("district", "day", F.sum("change").over(by_day).alias("n"), F.date_sub(F.lead("day").over(by_day), 1).alias("until"))
    )
    longest = F.struct("n", F.datediff("until", "day"), -F.unix_date("day"))
    peaks = levels.where("n > 0").groupBy("district").agg(F.max_by(F.struct("n", "day", "until"), longest).alias("_peak"))
    return outlets.join(peaks, "district", "left").select(
        "district",
        "n_outlets",
        F.coalesce("_peak.n", F.lit(0)).cast("long").alias("most_silent"),
        F.col("_peak.day").alias("peak_from"),
        F.col("_peak.until").alias("peak_to"),
    )
