"""Optional filters for dashboard drill-downs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq, ge, le, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when


@dataclass(frozen=True)
class ArticleFilter:
    """Filter criteria combined with AND. Fields set to None are ignored. Years are strings, e.g. '2017'."""

    subject: str | None = None
    year: str | None = None
    label: int | None = None
    from_year: str | None = None
    to_year: str | None = None

    def condition(self) -> Column:
        """Build the predicate for articles or cells. Year conditions enable partition pruning on the gold table."""
        comparisons = (
            ("subject", eq, self.subject),
            ("year", eq, self.year),
            ("label", eq, self.label),
            ("year", ge, self.from_year),
            ("year", le, self.to_year),
        )
        predicates = (
            compare(col(name), value)
            for name, compare, value in comparisons
            if value is not None
        )
        return reduce(and_, predicates, lit(True))


def matches_any_filter(filters: Mapping[str, ArticleFilter]) -> Column:
    """Return a predicate that is true when at least one of `filters` matches."""
    return reduce(
        or_, (article_filter.condition() for article_filter in filters.values())
    )


def match_filters(
    df: DataFrame, filters: Mapping[str, ArticleFilter], name_column: str
) -> DataFrame:
    """Return each row once per matching filter, with the filter name in `name_column`, in a single scan."""
    conditions = {
        name: article_filter.condition() for name, article_filter in filters.items()
    }
    matched_names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return df.filter(matches_any_filter(filters)).select(
        explode(matched_names).alias(name_column), "*"
    )
