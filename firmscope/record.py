"""The eight enrichment result columns, with their defaults and allowed values."""

UNKNOWN = "Unknown"
OTHER = "Other"
REACHABLE = "reachable"
UNREACHABLE = "unreachable"

# Columns populated by the model, each with the default used when its key is missing from the answer.
ANSWER_DEFAULTS = {
    "category": UNKNOWN,
    "company_size": UNKNOWN,
    "email_provider": UNKNOWN,
    "confidence": 0,
    "other_industry_category": "N/A",
    "website": UNKNOWN,
}
ANSWER_COLUMNS = tuple(ANSWER_DEFAULTS)
SITE_COLUMNS = ("website_status", "website_reason")
RESULT_COLUMNS = ANSWER_COLUMNS + SITE_COLUMNS
TEXT_RESULT_COLUMNS = tuple(name for name in RESULT_COLUMNS if name != "confidence")
RESULT_SCHEMA = ", ".join(
    f"{name} {'string' if name in TEXT_RESULT_COLUMNS else 'bigint'}"
    for name in RESULT_COLUMNS
)

# Metadata columns that jobs add to a list to record how a run processed each row.
RUN_COLUMNS = ("processed", "prompt", "json_span", "source_row_id", "saved_in_run")

# Allowed values listed in the prompt. Sizes and site ratings are in ascending order.
CHOICES = {
    "category": (
        "Technology and Software Development",
        "Professional Services",
        "Marketing and Advertising",
        "E-commerce and Retail",
        "Financial Service",
        "Education and e-learning",
        "Real Estate and Property Management",
        "Healthcare",
        "Logistics and Transportation",
        "Manufacturing and Industrial",
        OTHER,
    ),
    "company_size": (
        "solo",
        "1 to 5",
        "5 to 20",
        "20 to 50",
        "50 to 100",
        "100 to 200",
        "200 to 500",
        "500+",
    ),
    "email_provider": ("Yes", "No"),
    "website": (UNREACHABLE, "no_info", "little_info", "much_info"),
}

# Confidence bands with their inclusive score ranges.
CONFIDENCE_BANDS = {
    "very_confident": (90, 100),
    "moderate": (70, 89),
    "low": (40, 69),
    "very_low": (0, 39),
}
