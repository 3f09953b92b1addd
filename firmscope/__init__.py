"""Enrich lists of company web domains with industry, size and website attributes using Spark."""

from firmscope.operators.enrichment import enrich
from firmscope.profiles import EVIDENCE, GAPFILL, STANDARD, Profile, SizeRules

__all__ = ["EVIDENCE", "GAPFILL", "STANDARD", "Profile", "SizeRules", "enrich"]
