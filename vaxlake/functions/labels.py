"""Dashboard label tables: dose categories, weekdays and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dose label -> category, matched exactly. '1° Dose' and '2° Dose' use the
# degree sign U+00B0; the numbered boosters use the ordinal U+00BA; 'ª' is
# U+00AA. These are different characters, so '1º Dose' matches nothing.
DOSE_CATEGORIES = {
    "Primeira Dose": ["1° Dose", "1ª Dose", "Dose", "Única"],
    "Segunda Dose": ["2° Dose", "2ª Dose"],
    "Terceira Dose": ["3ª Dose", "Dose Adicional", "1º Reforço", "Reforço"],
    "Quarta Dose": ["4ª Dose", "2º Reforço"],
}
MAPPED_LABELS = [label for labels in DOSE_CATEGORIES.values() for label in labels]
# The first- and second-dose labels the days-to-second-dose figure spans.
PRIMARY_DOSE_LABELS = DOSE_CATEGORIES["Primeira Dose"] + DOSE_CATEGORIES["Segunda Dose"]

FIRST, SECOND, THIRD, FOURTH = DOSE_CATEGORIES

# Weekday labels, Monday first, as the dashboard shows them ('Sabádo' sic).
WEEKDAY_LABELS = ["1. Segunda", "2. Terça", "3. Quarta", "4. Quinta", "5. Sexta",
                  "6. Sabádo", "7. Domingo"]

# Age bands: (label, lowest age, highest age), bounds inclusive.
AGE_BANDS = [("0-11", 0, 11), ("12-17", 12, 17), ("18-29", 18, 29), ("30-39", 30, 39),
             ("40-49", 40, 49), ("50-59", 50, 59), ("60-69", 60, 69), ("70-79", 70, 79)]
OLDEST_BAND = ("80+", 80)
UNKNOWN_AGE = "unknown"


def dose_category(label: Column | str, keep_unmapped: bool = True) -> Column:
    """Map a dose label to its category.

    Unmapped labels (and NULL) pass through unchanged when ``keep_unmapped``,
    as the dose-totals dashboard shows them; otherwise they become NULL.
    """
    c = F.col(label) if isinstance(label, str) else label
    expr = None
    for category, labels in DOSE_CATEGORIES.items():
        cond = c.isin(labels)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(c if keep_unmapped else F.lit(None).cast("string"))


def weekday_label(ts: Column | str) -> Column:
    """Numbered weekday label of a timestamp in the session zone; NULL stays NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # F.get returns NULL for a NULL index, unlike element_at on a literal array.
    return F.get(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.weekday(c))


def age_band(age: Column | str) -> Column:
    c = F.col(age) if isinstance(age, str) else age
    expr = F.when(c.isNull() | (c < 0), F.lit(UNKNOWN_AGE))
    for label, low, high in AGE_BANDS:
        expr = expr.when(c.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND[0]))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Monday') of a timestamp in the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "EEEE")
