"""What the enrichment steps return, stated plainly in DuckDB SQL. The tests compare the two."""

_MONTH_FIRST_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([01]?[0-9]|2[0-3]):([0-5][0-9])"
)
_YEAR_FIRST_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^,\r\n]*)'


def draw(purpose: str, key: str) -> str:
    """The keyed draw from 0 to 9,999."""
    return (
        f"(('0x' || md5('42:{purpose}:' || {key}))::uhugeint % 10000::uhugeint)::bigint"
    )


def round_sql(value: str, decimals: int) -> str:
    """The rounding of prices."""
    return f"(round_even(({value})::double * 1e{decimals}, 0) / 1e{decimals})"


def _tariff_sql(purpose: str, low: float, high: float, decimals: int) -> str:
    value = f"{low}::double + {draw(purpose, 'corridor')} / 10000 * ({high}::double - {low}::double)"
    return f"printf('%.{decimals}f', {value})::double"


TARIFFS = f"""
{_tariff_sql("fee", 0.004, 0.012, 4)} as fee_pct,
{_tariff_sql("min", 0.5, 2.0, 2)} as min_fee_gbp,
{_tariff_sql("spr", 0.004, 0.015, 4)} as fx_spread
"""


def label_outcomes_sql(lines: str) -> str:
    """All lines with their time, customer text and outcome."""
    return f"""
    select *,
        case when regexp_matches(invoice_date, '^0000-|/0000 ') then null
             when regexp_full_match(invoice_date, '{_YEAR_FIRST_PATTERN}') then try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
             when regexp_full_match(invoice_date, '{_MONTH_FIRST_PATTERN}') then try_strptime(invoice_date, '%m/%d/%Y %H:%M')
        end as invoice_ts,
        try_cast(trunc(customer_id) as bigint)::varchar as customer,
        case when customer is null then 'no_customer'
             when left(invoice, 1) in ('C', 'c') then 'cancellation'
             when (quantity > 0 and price > 0 and isfinite(quantity) and isfinite(price)) is not true
                 then 'not_positive'
             when invoice_ts is null then 'bad_date'
             else 'kept'
        end as outcome
    from {lines}
    """


def clean_lines_sql(lines: str) -> str:
    """The valid sends among the lines."""
    return f"""
    select row_no, coalesce(invoice, 'nan') as invoice, customer as customer_id, invoice_ts, country, stock_code,
        quantity, price, {round_sql("quantity * price", 2)} as line_amount_gbp
    from ({label_outcomes_sql(lines)}) where outcome = 'kept'
    """


def regrain_sql(lines: str) -> str:
    """One transfer per invoice."""
    return f"""
    select invoice as transfer_id, first(customer_id order by row_no) as customer_id, min(invoice_ts) as transfer_ts,
        first(country order by row_no) filter (country is not null) as source_country,
        sum(line_amount_gbp::decimal(38, 2))::double as send_amount_gbp, count(*) as n_line_items
    from ({clean_lines_sql(lines)}) group by invoice
    """


def assign_destinations_sql(transfers: str) -> str:
    """One destination per sender of rolled-up transfers."""
    return f"""
    with anchors as (
        select customer_id,
            first(source_country order by transfer_ts, transfer_id) filter (source_country is not null)
                as anchor_country
        from {transfers} group by customer_id
    ), candidates as (
        select *, sum(weight) over (partition by source_country order by dest_country) as so_far,
            sum(weight) over (partition by source_country) as total
        from dest_weights
    ), chosen as (
        select customer_id, anchor_country, min(dest_country) as dest_country
        from (select *, if(anchor_country in (select source_country from dest_weights), anchor_country, '*')
            as source_country
              from anchors)
        join candidates using (source_country)
        where so_far * 10000 > {draw("dest", "customer_id")} * total
        group by all
    )
    select chosen.*, currency as dest_currency from chosen left join country_currency on dest_country = country
    """


def route_transfers_sql(lines: str) -> str:
    """The transfers of the lines with destination, currency and corridor."""
    return f"""
    with invoices as materialized ({regrain_sql(lines)})
    select invoices.*, dest_country, dest_currency,
        coalesce(source_country, 'nan') || ' -> ' || dest_country as corridor
    from invoices join ({assign_destinations_sql("invoices")}) using (customer_id)
    """


def price_transfers_sql(rows: str) -> str:
    """Rows that have an amount, a currency and tariffs, with their prices."""
    return f"""
    select r.*, gbp_mid_rate as fx_mid_rate,
        {round_sql("gbp_mid_rate * (1 - fx_spread)", 6)} as customer_rate,
        {round_sql("greatest(min_fee_gbp, fee_pct * send_amount_gbp)", 2)} as fee_gbp,
        {round_sql("send_amount_gbp + fee_gbp", 2)} as total_cost_gbp,
        {round_sql("send_amount_gbp * customer_rate", 2)} as recipient_amount,
        {round_sql("send_amount_gbp * fx_spread", 2)} as fx_margin_gbp
    from ({rows}) r left join fx_rates on dest_currency = currency
    """


def _split_fields_sql(record: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {record}, ',{_CSV_FIELD_PATTERN}', 1),
        lambda f: if(f like '"%"', replace(f[2:-2], '""', '"'), f))"""


def _get_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _number(name: str) -> str:
    return rf"if(regexp_full_match({_get_field_sql(name)}, '-?[0-9]+(\.[0-9]+)?'), {_get_field_sql(name)}, null)::double"


_FILES_WITH_HEADER = rf"""
select file_id, file_name,
    coalesce(array_to_string(
        list_transform(regexp_extract_all(hex(file_bytes), '..'), lambda pair: chr(('0x' || pair)::int)), ''), '')
            as body,
    regexp_replace(regexp_extract(body, '^[^\n]*\n?'), '\r?\n', '') as first_line,
    list_transform({_split_fields_sql("first_line")}, lambda name: case
        when name in ('Invoice', 'InvoiceNo') then 'invoice'
        when name in ('Customer ID', 'CustomerID') then 'customer_id'
        when name in ('Price', 'UnitPrice') then 'price'
        when name = 'InvoiceDate' then 'invoice_date'
        when name = 'StockCode' then 'stock_code'
        when name in ('Quantity', 'Country', 'Description') then lower(name)
        else name end) as header,
    list_filter(['country', 'customer_id', 'invoice', 'invoice_date', 'price', 'quantity'],
        lambda name: not list_contains(header, name)) as missing
from invoice_files
"""

CHECK_FILE_HEADERS = f"""
select file_id, file_name, len(missing) = 0 as accepted, coalesce(array_to_string(missing, ','), '') as missing_columns
from ({_FILES_WITH_HEADER})
"""

PARSED_FILE_LINES = rf"""
with files as (
    select file_id, header,
        list_filter(regexp_extract_all(body, '\n({_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*)', 1), lambda line: line <> '') as records
    from ({_FILES_WITH_HEADER}) where len(missing) = 0
), records as (
    select file_id, header, generate_subscripts(records, 1) as record_no, unnest(records) as line from files
)
select file_id, record_no, {_get_field_sql("invoice")} as invoice, {_get_field_sql("stock_code")} as stock_code,
    {_get_field_sql("description")} as description, {_number("quantity")} as quantity, {_get_field_sql("invoice_date")} as invoice_date,
    {_number("price")} as price, {_number("customer_id")} as customer_id, {_get_field_sql("country")} as country
from (select *, {_split_fields_sql("line")} as fields from records)
"""

FILE_LINES_IN_ORDER = (
    f"(select *, struct_pack(file_id, record_no) as row_no from ({PARSED_FILE_LINES}))"
)

CLEAN_LINES = clean_lines_sql("invoice_lines")

CLEAN_ACCOUNTING = f"""
select outcome, count(row_no) as n_lines, 100 * n_lines / (select nullif(count(*), 0) from invoice_lines) as line_pct
from unnest(['no_customer', 'cancellation', 'not_positive', 'bad_date', 'kept']) outcomes(outcome)
left join ({label_outcomes_sql("invoice_lines")}) using (outcome) group by outcome
"""

REGRAIN_TRANSFERS = regrain_sql("invoice_lines")

ASSIGN_DESTINATIONS = assign_destinations_sql(f"({REGRAIN_TRANSFERS})")

BUILD_CORRIDOR_DIM = f"""
select corridor, max(source_country) as source_country, max(dest_country) as dest_country,
    max(dest_currency) as dest_currency, {TARIFFS}
from ({route_transfers_sql("invoice_lines")}) group by corridor
"""

_TRANSFERS_WITH_TARIFFS = """
select transfer_id, corridor, send_amount_gbp, fee_gbp as old_fee_gbp, t.dest_currency, fee_pct, min_fee_gbp,
    c.fx_spread
from transfers t left join corridors c using (corridor)
"""

PRICE_TRANSFERS = f"""
select transfer_id, corridor, send_amount_gbp, old_fee_gbp, fx_mid_rate, fx_spread, customer_rate, fee_gbp,
    total_cost_gbp, recipient_amount, fx_margin_gbp
from ({price_transfers_sql(_TRANSFERS_WITH_TARIFFS)})
"""
