"""What the whole jobs return, stated plainly in DuckDB SQL. The tests compare the two."""

from sendworth.enrichment.duckdb_sql import (
    FILE_LINES_IN_ORDER,
    PARSED_FILE_LINES,
    TARIFFS,
    price_transfers_sql,
    route_transfers_sql,
)
from sendworth.incremental.duckdb_sql import MERGE_NEW_CORRIDORS, WITH_MERGED
from sendworth.models.duckdb_sql import (
    CUSTOMER_RFM,
    MARTS,
    VOLUME,
    WITH_MARTS,
    customer_mart_sql,
    percent,
)
from sendworth.quality.duckdb_sql import MART_TESTS
from sendworth.sources.tables import column_names


def _enrichment_sql(lines: str) -> str:
    with_tariffs = f"select *, 'GBP' as send_currency, {TARIFFS} from ({route_transfers_sql(lines)})"
    return f"select {', '.join(column_names('transfers'))} from ({price_transfers_sql(with_tariffs)})"


def _mart_size_sql(mart: str) -> str:
    volume = "monetary_gbp" if mart == "dim_customer_rfm" else "total_volume_gbp"
    return f"select '{mart}' as mart, count(*) as n_rows, sum({volume}::decimal(38, 2))::double as volume from {mart}"


def _publication_sql(number: int, corridors: str) -> str:
    landed = f"""
    select 'fct_transfers' as name, count(*) as n_rows, {VOLUME}::double as volume from transfers
    union all select 'dim_corridor', count(*), null from {corridors}
    union all select 'dim_fx', count(*), null from fx_rates
    """
    return f"""
    {WITH_MARTS}
    select {number}::bigint as publication, name as output_name, unnest(['table', 'files']) as form, n_rows,
        volume as total_volume_gbp
    from ({landed})
    union all select {number}, mart, 'table', n_rows, volume from ({" union all ".join(map(_mart_size_sql, MARTS))})
    """


INGEST_INVOICE_FILES = PARSED_FILE_LINES

ENRICH_INVOICE_FILES = _enrichment_sql(FILE_LINES_IN_ORDER)

ENRICH_TRANSFERS = _enrichment_sql("invoice_lines")

EXPORT_AND_LOAD_WAREHOUSE = """
select t.*, fee_pct, min_fee_gbp, as_of
from transfers t left join corridors using (corridor) left join fx_rates on t.dest_currency = currency
"""

BUILD_MARTS = f"""
{WITH_MARTS}
select mart, n_rows, volume as total_volume_gbp, count(*) filter (not passed) as n_failed_tests
from ({" union all ".join(map(_mart_size_sql, MARTS))}) join ({MART_TESTS}) using (mart) group by all
"""

PREVIEW_MODEL = f"select * from ({CUSTOMER_RFM}) order by customer_id limit 5"

REFRESH_WAREHOUSE = f"""
{WITH_MERGED}, all_corridors as ({MERGE_NEW_CORRIDORS})
from ({_publication_sql(1, "corridors")})
union all
from (with transfers as (from merged) from ({_publication_sql(2, "all_corridors")}))
"""

SEGMENT_CUSTOMERS_END_TO_END = customer_mart_sql(f"({ENRICH_TRANSFERS})")

DASHBOARD_REFRESH = f"""
{WITH_MARTS}, customers as (
    select count(*) filter (is_high_value_top_decile) as n_high_value,
        count(*) filter (is_high_value_top_decile and frequency = 1) as n_single_transfer_outliers,
        {percent("count(*) filter (rfm_segment = 'Champions')", "count(*)")} as champions_customer_pct,
        {percent("sum(if(rfm_segment = 'Champions', volume, 0))", "sum(volume)")} as champions_volume_pct
    from (select *, monetary_gbp::decimal(38, 2) as volume from dim_customer_rfm)
)
select n_customers, total_volume_gbp, top_10pct_volume_share, customers.*
from fct_volume_concentration positional join customers where n_customers > 0
"""
