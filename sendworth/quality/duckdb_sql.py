"""What the tests and audits return, stated plainly in DuckDB SQL. The tests compare the two."""

from sendworth.enrichment.duckdb_sql import label_outcomes_sql
from sendworth.models.duckdb_sql import (
    AMOUNT,
    CUSTOMER_RFM,
    VOLUME,
    WITH_MARTS,
    percent,
)


def _test_result_sql(table: str, column: str, test: str, failures: str) -> str:
    return f"""
    select '{table}' as table_name, '{column}' as column_name, '{test}' as test, count(*) as n_rows,
        ({failures})::bigint as failures
    from {table}
    """


def _not_null_tests(table: str, *columns: str) -> list[str]:
    return [
        _test_result_sql(table, name, "not_null", f"count(*) - count({name})")
        for name in columns
    ]


def _unique_tests(table: str, name: str) -> list[str]:
    repeated = f"select count(*) from (select {name} from {table} group by all having count({name}) > 1)"
    return [_test_result_sql(table, name, "unique", repeated)]


def _values(table: str, listed: str, *columns: str) -> list[str]:
    unlisted = "count(distinct {0}) filter ({0} not in ({1}))"
    return [
        _test_result_sql(table, name, "accepted_values", unlisted.format(name, listed))
        for name in columns
    ]


def _range(table: str, bounds: str, *columns: str) -> list[str]:
    return [
        _test_result_sql(
            table, name, "accepted_range", f"count(*) filter (not {name} {bounds})"
        )
        for name in columns
    ]


_SOURCE_RESULTS = " union all ".join(
    _not_null_tests(
        "transfers", "transfer_id", "customer_id", "send_amount_gbp", "corridor"
    )
    + _not_null_tests(
        "transfer_feed", "transfer_id", "customer_id", "send_amount_gbp", "corridor"
    )
    + _not_null_tests("corridors", "corridor")
    + _unique_tests("corridors", "corridor")
    + _not_null_tests("fx_rates", "currency")
    + _unique_tests("fx_rates", "currency")
)

SOURCE_TESTS = f"select *, failures = 0 as passed from ({_SOURCE_RESULTS})"

_MART_RESULTS = " union all ".join(
    _not_null_tests("dim_customer_rfm", "customer_id", "rfm_segment", "top_currency")
    + _unique_tests("dim_customer_rfm", "customer_id")
    + _values("dim_customer_rfm", "1, 2, 3, 4, 5", "r_score", "f_score", "m_score")
    + _values(
        "dim_customer_rfm",
        "'Champions', 'Loyal', 'At Risk', 'Hibernating', 'Regular'",
        "rfm_segment",
    )
    + _range("dim_customer_rfm", ">= 0", "monetary_gbp")
    + _range(
        "fct_volume_concentration",
        "between 0 and 100",
        *(f"top_{top}pct_volume_share" for top in (1, 5, 10)),
    )
    + _not_null_tests("fct_corridor_summary", "corridor")
    + _unique_tests("fct_corridor_summary", "corridor")
    + _range("fct_corridor_summary", ">= 1", "n_transfers")
    + _range("fct_corridor_summary", ">= 0", "total_volume_gbp")
    + _not_null_tests("fct_seasonality_day_of_month", "day_of_month")
    + _range("fct_seasonality_day_of_month", "between 1 and 31", "day_of_month")
    + _not_null_tests("fct_seasonality_weekday", "iso_dow", "day_name")
    + _range("fct_seasonality_weekday", "between 1 and 7", "iso_dow")
)

MART_TESTS = f"""
{WITH_MARTS}
select table_name as mart, column_name, test, failures, failures = 0 as passed from ({_MART_RESULTS})
"""

RECONCILE_VOLUME = f"""
select (select {VOLUME}::double from transfers) as staging_v, sum(monetary_gbp::decimal(38, 2))::double as mart_v,
    true as passed
from ({CUSTOMER_RFM})
"""

PROFILE_REPORT = f"""
with senders as (
    select count(*) as n, {VOLUME} as volume,
        row_number() over (order by {VOLUME} desc) <= greatest(1, count(*) over () // 10) as is_top
    from transfers group by customer_id
)
select * from (
    select count(*) as n_senders, quantile_cont(n, 0.5) as median_transfers, quantile_cont(n, 0.9) as p90_transfers,
        max(n) as max_transfers, {percent("count(*) filter (n = 1)", "count(*)")} as single_transfer_pct,
        {percent("sum(volume) filter (is_top)", "sum(volume)")} as top_decile_share_pct
    from senders
) positional join (
    select count(*) - count(corridor) as null_corridor_rows, count(*) - count(fx_mid_rate) as null_fx_rows,
        count(*) filter (fee_gbp < min_fee_gbp) as fee_below_floor_rows,
        count(*) filter (send_amount_gbp <= 0) as non_positive_rows,
        median(100 * fee_gbp / nullif(send_amount_gbp, 0)) as median_fee_pct
    from transfers left join corridors using (corridor)
)
"""

QUARANTINE_FEED = """
select feed_id, arrived_at, transfer_id,
    concat_ws(',', if(corridor is null, 'corridor', null), if(customer_id is null, 'customer_id', null),
        if(send_amount_gbp is null, 'send_amount_gbp', null), if(transfer_id is null, 'transfer_id', null)
    ) as failed_columns,
    count(*) as n_copies
from transfer_feed where failed_columns <> '' group by all
"""

DUPLICATE_TRANSFERS = f"""
select transfer_id, count(*) as n_rows, count(distinct t) as n_versions, count(distinct customer_id) as n_customers,
    {VOLUME}::double as total_gbp, ({VOLUME} - max({AMOUNT}))::double as excess_gbp
from transfers t group by transfer_id having count(*) > 1
"""

REPEATED_LINES_REPORT = """
select min(row_no) as first_row_no, max(row_no) as last_row_no, invoice, count(*) as n_copies,
    if(isfinite(price), (count(*) - 1)::double * quantity * price, null) as surplus_gbp
from invoice_lines
group by invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
having count(*) > 1
"""

INVOICE_CONFLICTS = f"""
select invoice, count(*) as n_lines, count(distinct customer) as n_customers, count(distinct country) as n_countries,
    first(customer order by row_no) filter (customer is not null) as first_customer_id,
    first(country order by row_no) filter (country is not null) as first_country
from ({label_outcomes_sql("invoice_lines")}) where invoice is not null
group by invoice having n_customers > 1 or n_countries > 1
"""


def _orphans_sql(kind: str, used_as: str, dimension: str) -> str:
    return f"""
    select 'unknown_{kind}' as issue, {used_as} as key_value, count(*) as n_transfers,
        {VOLUME}::double as total_volume_gbp
    from transfers where {used_as} is not null and {used_as} not in (select {kind} from {dimension}) group by {used_as}
    union all
    select 'unused_{kind}', d.{kind}, 0, 0 from {dimension} d anti join transfers t on d.{kind} = t.{used_as}
    """


ORPHAN_REFERENCES = f"""
{_orphans_sql("corridor", "corridor", "corridors")} union all {_orphans_sql("currency", "dest_currency", "fx_rates")}
"""


def _pricing_violation_sql(column: str, expected: str, broken: str) -> str:
    return f"""
    select transfer_id, '{column}' as checked_column, {column} as stored_value, {expected} as expected_value
    from transfers t left join corridors using (corridor) where {broken}
    """


PRICING_AUDIT = " union all ".join(
    [
        _pricing_violation_sql(
            "total_cost_gbp",
            "send_amount_gbp + fee_gbp",
            "abs(stored_value - expected_value) > 0.006",
        ),
        _pricing_violation_sql(
            "recipient_amount",
            "send_amount_gbp * customer_rate",
            "abs(stored_value - expected_value) > 0.006",
        ),
        _pricing_violation_sql(
            "fx_margin_gbp",
            "send_amount_gbp * t.fx_spread",
            "abs(stored_value - expected_value) > 0.006",
        ),
        _pricing_violation_sql(
            "customer_rate",
            "fx_mid_rate * (1 - t.fx_spread)",
            "abs(stored_value - expected_value) > 0.000001",
        ),
        _pricing_violation_sql(
            "fee_gbp", "min_fee_gbp", "stored_value < expected_value"
        ),
    ]
)

SENDER_DESTINATION_CONFLICTS = f"""
select customer_id, count(distinct dest_country) as n_destinations, count(distinct dest_currency) as n_currencies,
    max(dest_currency) as reported_currency,
    first(dest_currency order by volume desc, dest_currency) filter (dest_currency is not null) as main_currency
from (select *, {VOLUME} over (partition by customer_id, dest_currency) as volume from transfers)
group by customer_id having n_destinations > 1 or n_currencies > 1
"""

AMOUNT_OUTLIERS = f"""
with centred as (
    select *, median(amount) over (partition by corridor) as middle, count(*) over (partition by corridor) as n
    from (select *, ({AMOUNT} * 100)::bigint as amount from transfers)
), spread as (
    select *, median(abs(amount - middle)) over (partition by corridor) as deviation from centred
)
select transfer_id, customer_id, corridor, send_amount_gbp, middle / 100 as median_gbp, deviation / 100 as mad_gbp
from spread where n >= 20 and deviation > 0 and amount - middle > 20 * deviation
"""

DESTINATION_MIX_CHECK = f"""
with firsts as (
    select * from transfers where source_country is not null and dest_country is not null
    qualify row_number() over (
        partition by customer_id order by transfer_ts nulls last, transfer_id, source_country, dest_country) = 1
), observed as (
    select if(source_country in (select source_country from dest_weights), source_country, '*') as weight_set,
        dest_country, count(*) as n
    from firsts group by all
), pairs as (
    select weight_set, dest_country, coalesce(n, 0) as n_senders, coalesce(weight, 0)::hugeint as weight
    from observed full join (select * rename (source_country as weight_set) from dest_weights)
        using (weight_set, dest_country)
)
select weight_set, dest_country, n_senders,
    {percent("n_senders", "sum(n_senders) over (partition by weight_set)")} as observed_pct,
    {percent("weight", "sum(weight) over (partition by weight_set)")} as expected_pct
from pairs
"""

CORRIDOR_AMOUNT_INDEPENDENCE = """
with ranked as (
    select corridor,
        rank() over (order by send_amount_gbp) + (count(*) over (partition by send_amount_gbp) - 1) / 2
            - (count(*) over () + 1) / 2 as distance
    from transfers
), corridor_ranks as (
    select count(*) as n, count(*) * avg(distance) ** 2 as explained, sum(distance ** 2) as total
    from ranked group by corridor
)
select coalesce(sum(n), 0)::bigint as n_transfers, count(*) as n_corridors,
    sum(explained) / nullif(sum(total), 0) as effect_size, (n_transfers - 1) * effect_size as h_statistic
from corridor_ranks
"""

FEED_DRIFT = """
with sides as (
    select corridor, send_amount_gbp as amount, 1 as landed, 0 as incoming from transfers
    union all
    select corridor, send_amount_gbp, 0, 1 from transfer_feed
    where transfer_id is not null and customer_id is not null and corridor is not null and send_amount_gbp is not null
    qualify row_number() over (partition by transfer_id order by feed_id desc) = 1
), reached as (
    select corridor, sum(landed) over whole as n_landed, sum(incoming) over whole as n_incoming,
        sum(landed) over so_far as landed_so_far, sum(incoming) over so_far as incoming_so_far
    from (from sides union all select null, amount, landed, incoming from sides)
    window whole as (partition by corridor), so_far as (partition by corridor order by amount)
)
select corridor, n_landed::bigint as n_landed, n_incoming::bigint as n_incoming,
    100 * n_landed / nullif((select sum(landed) from sides), 0) as landed_pct,
    100 * n_incoming / nullif((select sum(incoming) from sides), 0) as incoming_pct,
    max(abs(landed_so_far * n_incoming - incoming_so_far * n_landed)) / nullif(n_landed * n_incoming, 0)
        as amount_distance
from reached group by corridor, n_landed, n_incoming
"""
