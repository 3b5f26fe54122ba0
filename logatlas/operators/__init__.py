"""Relational building blocks of the reports: filters, joins, aggregates, orders."""

from logatlas.operators.aggregations import (
    collect_countries_by_url,
    count_by_country_url,
    count_by_host,
    count_by_url,
    format_country_list,
    resolve_host_country,
    sum_by_country,
)
from logatlas.operators.filters import filter_named_countries, filter_path_requests
from logatlas.operators.joins import (
    count_located,
    join_host_counts,
    join_requests_country,
    join_url_countries,
)
from logatlas.operators.ordering import (
    sort_by_count_desc,
    sort_by_country_then_count,
    sort_by_url,
    with_position,
)
from logatlas.operators.ranking import top_per_group

__all__ = [
    "count_located",
    "collect_countries_by_url",
    "count_by_country_url",
    "count_by_host",
    "count_by_url",
    "filter_named_countries",
    "filter_path_requests",
    "format_country_list",
    "join_host_counts",
    "join_requests_country",
    "join_url_countries",
    "resolve_host_country",
    "sort_by_count_desc",
    "sort_by_country_then_count",
    "sort_by_url",
    "sum_by_country",
    "top_per_group",
    "with_position",
]
