"""Domain rules of the warehouse as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price bands in ascending order: the name for a NULL price, the band for every
# price below 100, nine bands 100 wide named after their exclusive upper bound,
# and one open band from 1000 upwards.
BAND_NAMES = ["NA", "Below_100", "Below_200", "Below_300", "Below_400", "Below_500",
              "Below_600", "Below_700", "Below_800", "Below_900", "Below_1000", "Above_1000"]
# Inclusive bounds of the lowest and the open band; the bands between them run
# from N - 100 to N - 0.01.
LOWEST_BAND_MIN = "-9999.99"
OPEN_BAND_MAX = "9999999"

TITLE_DEFAULT = "No Name"
REVIEW_DATE_FORMAT = "M d, yyyy"   # e.g. "09 13, 2009" or "3 7, 2014"


def load_date_of_path(path: Column) -> Column:
    """The batch's load date, from the ``load_date=YYYY-MM-DD`` path segment."""
    text = F.regexp_extract(path, r"load_date=(\d{4}-\d{2}-\d{2})", 1)
    return F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")


def batch_id_of(load_date: Column) -> Column:
    """A batch's id: its load date as the number YYYYMMDD."""
    return F.date_format(load_date, "yyyyMMdd").cast("bigint")


def primary_category(categories: Column) -> Column:
    """First element of the first category path; NULL when either is missing."""
    return F.get(F.get(categories, 0), 0)


def title_or_default(title: Column) -> Column:
    return F.coalesce(title, F.lit(TITLE_DEFAULT))


def price_band(price: Column) -> Column:
    """Name of the band holding a decimal price (``NA`` for NULL)."""
    upper = (F.floor(price / 100).cast("int") + 1) * 100
    return (F.when(price.isNull(), F.lit("NA"))
            .when(price < 100, F.lit("Below_100"))
            .when(price >= 1000, F.lit("Above_1000"))
            .otherwise(F.concat(F.lit("Below_"), upper.cast("string"))))


def band_bounds(name: Column) -> tuple[Column, Column]:
    """Inclusive (min_price, max_price) of a band name, as decimal(9,2)."""
    upper = F.regexp_extract(name, r"^Below_(\d+)$", 1).try_cast("int")
    lo = (F.when(name == "Below_100", F.lit(LOWEST_BAND_MIN).cast("decimal(9,2)"))
          .when(name == "Above_1000", F.lit(1000).cast("decimal(9,2)"))
          .when(upper.isNotNull(), (upper - 100).cast("decimal(9,2)")))
    hi = (F.when(name == "Above_1000", F.lit(OPEN_BAND_MAX).cast("decimal(9,2)"))
          .when(upper.isNotNull(), (upper.cast("decimal(9,2)") - F.lit("0.01").cast("decimal(9,2)"))
                .cast("decimal(9,2)")))
    return lo.cast("decimal(9,2)"), hi.cast("decimal(9,2)")


def _votes(helpful: Column) -> tuple[Column, Column, Column]:
    usable = F.size(helpful) == 2
    votes = F.get(helpful, 0)
    total = F.get(helpful, 1)
    return usable & votes.isNotNull() & total.isNotNull(), votes, total


def helpful_ratio(helpful: Column) -> Column:
    """Helpful votes over total votes (a total of 0 counts as 1), 2 places, half up."""
    usable, votes, total = _votes(helpful)
    divisor = F.when(total == 0, F.lit(1)).otherwise(total).cast("decimal(20,0)")
    ratio = F.round(votes.cast("decimal(20,0)") / divisor, 2)
    return F.when(usable, ratio.try_cast("decimal(12,2)"))


def helpful_score(helpful: Column) -> Column:
    """The helpful ratio rounded half up to a whole number."""
    return F.round(helpful_ratio(helpful), 0).try_cast("int")


def review_date(text: Column) -> Column:
    """Review day from ``MM d, yyyy`` text (one or two digit month and day)."""
    return F.try_to_date(text, REVIEW_DATE_FORMAT)


def differs(old: Column, new: Column) -> Column:
    """True when two values differ, NULL being equal only to NULL."""
    return ~old.eqNullSafe(new)


def preference_ratio(high: Column, low: Column) -> Column:
    """Five-star over one-star count, 2 places half up, as a double; NULL for no one-star."""
    ratio = F.round(high.cast("decimal(20,0)") / low.cast("decimal(20,0)"), 2)
    return F.when(low != 0, ratio).cast("double")
