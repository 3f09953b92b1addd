"""Prompt rendering from a profile's template."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmscope.functions.text import snippet
from firmscope.profiles import Profile


def render_prompt(profile: Profile) -> Column:
    """Render a prompt from the ``domain``, ``website_status`` and ``site_text`` columns.

    The template is split on its placeholders and concatenated with the values, so a literal
    ``{domain}`` in the page text is not substituted. Return null if the profile has no template.
    """
    if profile.prompt_template is None:
        return F.lit(None).cast("string")
    placeholders = {
        "{domain}": F.col("domain"),
        "{status}": F.col("website_status"),
        "{text}": snippet(F.col("site_text"), profile.snippet_len),
    }
    parts = re.split(
        f"({'|'.join(map(re.escape, placeholders))})", profile.prompt_template
    )
    return F.concat(
        *[placeholders[part] if part in placeholders else F.lit(part) for part in parts]
    )
