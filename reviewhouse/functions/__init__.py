"""Column expressions: JSON strictness and field access, and the domain rules
(primary category, price band, helpfulness, review dates, load dates)."""

from reviewhouse.functions.domain import (
    BAND_NAMES,
    band_bounds,
    batch_id_of,
    differs,
    helpful_ratio,
    helpful_score,
    load_date_of_path,
    preference_ratio,
    price_band,
    primary_category,
    review_date,
    title_or_default,
)
from reviewhouse.functions.json import (
    json_field,
    json_field_text,
    strict_json_document,
)

__all__ = [
    "BAND_NAMES", "band_bounds", "batch_id_of", "differs", "helpful_ratio", "helpful_score",
    "load_date_of_path", "preference_ratio", "price_band", "primary_category", "review_date",
    "title_or_default", "json_field", "json_field_text", "strict_json_document",
]
