"""The load restated as one DuckDB SQL text, to check the Spark jobs against.

``WAREHOUSE_CTES`` is a ``WITH`` prefix over the raw feeds (registered as
views under their own names) that defines every warehouse table by the same
rules as ``storeline.operators.entities``, written independently with
window functions. Each constant below appends one query to it.
"""

from __future__ import annotations

from storeline.sources.csv_feeds import FEED_HEADERS, TYPED_COLUMNS

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_NUM = r"'[+-]?[0-9]+(\.[0-9]*)?'"
_UUID = r"'[0-9A-Fa-f]{4}(-?[0-9A-Fa-f]{4}){7}|\{[0-9A-Fa-f]{4}(-?[0-9A-Fa-f]{4}){7}\}'"
_TIME = r"'([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]|[01][0-9]|2[0-3]):([0-5][0-9])'"


def _int(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (f"(case when regexp_full_match({t}, {_NUM}) then (select case when v between -2147483648 and "
            f"2147483647 then cast(v as integer) end from (select try_cast(regexp_extract({t}, '^[+-]?[0-9]+') "
            f"as hugeint) as v)) end)")


def _dec(c: str, p: int) -> str:
    t = f"trim({c}, {_WS})"
    return f"(case when regexp_full_match({t}, {_NUM}) then try_cast({t} as decimal({p},2)) end)"


def _rating(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"(case when regexp_full_match({t}, {_NUM}) then cast(try_cast({t} as float) as double) end)"


def _uuid(c: str) -> str:
    h = f"lower(regexp_replace({c}, '[{{}}-]', '', 'g'))"
    return (f"(case when regexp_full_match({c}, {_UUID}) then substr({h},1,8) || '-' || substr({h},9,4) || '-' || "
            f"substr({h},13,4) || '-' || substr({h},17,4) || '-' || substr({h},21,12) end)")


def _time(c: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({c}, {_TIME}, {i})"

    iso = f"{g(3)} || '-' || {g(2)} || '-' || {g(1)} || ' ' || lpad({g(4)}, 2, '0') || ':' || {g(5)} || ':00'"
    return f"(case when regexp_full_match({c}, {_TIME}) then try_cast({iso} as timestamp) end)"


def _long(c: str, n: int) -> str:
    return f"coalesce(length(rtrim({c})) > {n}, false)"


def _fit(c: str, n: int) -> str:
    return f"(case when length({c}) > {n} then substr({c}, 1, {n}) else {c} end)"


def _nl(cols: str) -> str:
    return ", ".join(f"{c.strip()} asc nulls last" for c in cols.split(","))


_C_COLS = "customer_id, age, gender, location, review_rating, subscription_status, frequency_of_purchases"
_P_COLS = ("product_id, product_name, brand_name, category, selling_price, quantity, model_number, "
           "shipping_weight, product_url, stock, dimensions, color, size, product_description")
_T_ORDER = ("purchase_date, customer_id, product_id, purchase_amount_usd, payment_method, shipping_type, "
            "promo_code_used, discount_applied")

WAREHOUSE_CTES = f"""
with typed_customers as (
  select case when customer_id between -2147483648 and 2147483647 then cast(customer_id as integer) end
           as customer_id,
         {_int('age')} as age, gender, location, {_rating('review_rating')} as review_rating,
         subscription_status, frequency_of_purchases, delivered_at
  from customer_feed
),
customer_candidates as (
  select customer_id, age, {_fit('gender', 10)} as gender, {_fit('location', 255)} as location, review_rating,
         {_fit('subscription_status', 20)} as subscription_status,
         {_fit('frequency_of_purchases', 20)} as frequency_of_purchases, delivered_at
  from typed_customers
  where customer_id is not null and not ({_long('gender', 10)} or {_long('location', 255)}
        or {_long('subscription_status', 20)} or {_long('frequency_of_purchases', 20)})
),
customers as (
  select {_C_COLS} from (
    select *, row_number() over (partition by customer_id order by {_nl(_C_COLS)}) as rn
    from customer_candidates) where rn = 1
),
typed_products as (
  select {_uuid('product_id')} as product_id, product_name, brand_name, category,
         {_dec("regexp_extract(selling_price, '\\$([0-9,]+\\.?[0-9]*)', 1)", 10)} as selling_price,
         {_int('quantity')} as quantity, model_number, {_dec('shipping_weight', 10)} as shipping_weight,
         product_url, {_int('stock')} as stock, dimensions, color, size_quantity_variant as size,
         product_description, delivered_at
  from product_feed
),
product_candidates as (
  select product_id, {_fit('product_name', 255)} as product_name, {_fit('brand_name', 255)} as brand_name,
         category, selling_price, quantity, {_fit('model_number', 500)} as model_number, shipping_weight,
         product_url, stock, dimensions, color, size, product_description
  from typed_products
  where product_id is not null
    and not ({_long('product_name', 255)} or {_long('brand_name', 255)} or {_long('model_number', 500)})
),
products as (
  select {_P_COLS} from (
    select *, row_number() over (partition by product_id order by {_nl(_P_COLS)}) as rn
    from product_candidates) where rn = 1
),
events as (
  select case when user_id between -2147483648 and 2147483647 then cast(user_id as integer) end as customer_id,
         product_id as product_id_raw, {_uuid('product_id')} as product_id,
         {_time('time_stamp')} as purchase_date, interaction_type
  from activity_feed
),
activity_events as (select * from events where purchase_date is not null),
joined as (
  select e.*, {_dec('c.purchase_amount_usd', 10)} as purchase_amount_usd, c.payment_method, c.shipping_type,
         c.promo_code_used, {_dec('c.discount_applied', 5)} as discount_applied,
         e.customer_id in (select customer_id from customers) as c_ok,
         e.product_id in (select product_id from products) as p_ok,
         e.product_id_raw is not null and not coalesce(regexp_full_match(e.product_id_raw, {_UUID}), false)
           as bad_raw
  from activity_events e left join customer_feed c on e.customer_id = c.customer_id
),
transaction_rows as (
  select purchase_date, customer_id, product_id, purchase_amount_usd,
         {_fit('payment_method', 50)} as payment_method, {_fit('shipping_type', 50)} as shipping_type,
         {_fit('promo_code_used', 50)} as promo_code_used, discount_applied
  from joined
  where not bad_raw and customer_id is not null and product_id is not null and coalesce(c_ok, false)
    and coalesce(p_ok, false)
    and not ({_long('payment_method', 50)} or {_long('shipping_type', 50)} or {_long('promo_code_used', 50)})
),
transactions as (
  select cast(row_number() over (order by {_nl(_T_ORDER)}) as bigint) as transaction_id,
         customer_id, product_id, purchase_date, purchase_amount_usd, payment_method, shipping_type,
         promo_code_used, discount_applied
  from transaction_rows
),
interactions as (
  select cast(row_number() over (order by {_nl('timestamp, user_id, product_id, interaction_type')})
           as bigint) as interaction_id, user_id, product_id, interaction_type, timestamp
  from (select customer_id as user_id, product_id, {_fit('payment_method', 50)} as interaction_type,
               purchase_date as timestamp
        from joined
        where not bad_raw and (customer_id is null or coalesce(c_ok, false))
          and (product_id is null or coalesce(p_ok, false)) and not {_long('payment_method', 50)})
),
discounts as (
  select promo_code_used, discount_applied, transaction_id, customer_id, product_id, purchase_date
  from transactions where promo_code_used is not null
),
product_categories as (select distinct product_id as category_id, category as category_name from products),
product_variants as (
  select distinct product_id, coalesce(size, 'Unknown') as size, coalesce(color, 'Unknown') as color,
         coalesce(quantity, 0) as stock_quantity
  from products
),
top_selling_products as (
  select p.product_id, p.product_name, p.brand_name, p.category, count(*) as total_sales,
         cast(sum(t.purchase_amount_usd) as decimal(20,2)) as total_revenue
  from transactions t join products p on t.product_id = p.product_id
  group by p.product_id, p.product_name, p.brand_name, p.category
),
customer_sales_summary as (
  select c.customer_id, c.age, c.gender, c.location, count(*) as total_transactions,
         cast(sum(t.purchase_amount_usd) as decimal(20,2)) as total_spent,
         avg(c.review_rating) as avg_review_rating
  from customers c join transactions t on c.customer_id = t.customer_id
  group by c.customer_id, c.age, c.gender, c.location
)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


BUILD_CUSTOMERS_SQL = _q("select * from customers")
BUILD_PRODUCTS_SQL = _q("select * from products")
ACTIVITY_EVENTS_SQL = _q("select * from activity_events")
BUILD_TRANSACTIONS_SQL = _q("select * from transactions")
BUILD_INTERACTIONS_SQL = _q("select * from interactions")
BUILD_DISCOUNTS_SQL = _q("select * from discounts")
BUILD_PRODUCT_CATEGORIES_SQL = _q("select * from product_categories")
BUILD_PRODUCT_VARIANTS_SQL = _q("select * from product_variants")
TOP_SELLING_PRODUCTS_SQL = _q("select * from top_selling_products order by total_sales desc, product_id")
CUSTOMER_SALES_SUMMARY_SQL = _q("select * from customer_sales_summary")
TOP_K_PRODUCTS_SQL = _q("""
select cast(row_number() over (order by total_sales desc, product_id) as integer) as rank, *
from top_selling_products order by total_sales desc, product_id limit 10""")
DAILY_SALES_SQL = _q("""
select cast(purchase_date as date) as day, count(*) as sales, count(distinct customer_id) as customers,
       cast(sum(purchase_amount_usd) as decimal(20,2)) as revenue
from transactions group by 1""")
PAYMENT_SHIPPING_MIX_SQL = _q("""
select payment_method, shipping_type, count(*) as transactions,
       cast(sum(purchase_amount_usd) as decimal(20,2)) as revenue,
       count(*) / (select count(*) from transactions) as share
from transactions group by 1, 2""")
CATEGORY_SALES_SQL = _q("""
select p.category, count(distinct t.product_id) as products_sold, count(*) as sales,
       cast(sum(t.purchase_amount_usd) as decimal(20,2)) as revenue
from transactions t join products p using (product_id) group by 1""")
DEMOGRAPHIC_SALES_SQL = _q("""
select age, gender, count(*) as buyers, cast(sum(total_transactions) as bigint) as sales,
       cast(sum(total_spent) as decimal(20,2)) as revenue
from customer_sales_summary group by 1, 2""")
INTERACTION_BREAKDOWN_SQL = _q("""
select interaction_type, count(*) as events, count(distinct user_id) as users,
       count(distinct product_id) as products
from interactions group by 1""")
PRODUCT_SALES_OVER_TIME_SQL = _q("""
select product_id, date_trunc('month', purchase_date) as month_start, count(*) as sales,
       cast(sum(purchase_amount_usd) as decimal(20,2)) as revenue
from transactions group by 1, 2""")
CUSTOMER_FIRST_LAST_PURCHASE_SQL = _q("""
select customer_id, min(purchase_date) as first_purchase, max(purchase_date) as last_purchase,
       count(*) as transactions, count(distinct product_id) as distinct_products,
       count(distinct cast(purchase_date as date)) as active_days
from transactions group by 1""")
PROMO_CODE_USAGE_SQL = _q("""
select d.promo_code_used, count(*) as transactions, count(distinct t.customer_id) as customers,
       avg(cast(d.discount_applied as double)) as avg_discount,
       cast(sum(t.purchase_amount_usd) as decimal(20,2)) as revenue
from discounts d join transactions t using (transaction_id) group by 1""")
BRAND_SALES_SQL = _q("""
select brand_name, count(*) as products, cast(sum(total_sales) as bigint) as sales,
       cast(sum(total_revenue) as decimal(20,2)) as revenue,
       arg_min(product_id, (-total_sales, product_id)) as top_product
from top_selling_products group by 1""")
PRODUCT_RANK_IN_CATEGORY_SQL = _q("""
select category, rank, product_id, total_sales, total_revenue from (
  select *, cast(row_number() over (partition by category order by total_sales desc,
         total_revenue desc nulls last, product_id) as integer) as rank
  from top_selling_products) where rank <= 3""")
SALES_CUBE_SQL = _q("""
select period, payment_method, shipping_type,
       cast(grouping(period, payment_method, shipping_type) as integer) as grouping_mask,
       count(*) as sales, cast(sum(purchase_amount_usd) as decimal(20,2)) as revenue
from (select *, case when purchase_date >= timestamp '2023-01-01' and purchase_date < timestamp '2023-04-01'
                     then '2023_q1'
                     when purchase_date >= timestamp '2023-04-01' and purchase_date < timestamp '2023-07-01'
                     then '2023_q2'
                     when purchase_date >= timestamp '2023-07-01' and purchase_date < timestamp '2023-10-01'
                     then '2023_q3'
                     when purchase_date >= timestamp '2023-10-01' and purchase_date < timestamp '2024-01-01'
                     then '2023_q4' else 'old_data' end as period
      from transactions)
group by cube (period, payment_method, shipping_type)""")
CUSTOMER_360_SQL = _q("""
select c.customer_id, c.age, c.gender, c.location, c.subscription_status,
       coalesce(t.transactions, 0) as transactions, t.total_spent, t.first_purchase, t.last_purchase,
       coalesce(t.distinct_products, 0) as distinct_products, coalesce(i.interactions, 0) as interactions,
       coalesce(d.discounts, 0) as discounts
from customers c
left join (select customer_id, count(*) as transactions,
                  cast(sum(purchase_amount_usd) as decimal(20,2)) as total_spent,
                  min(purchase_date) as first_purchase, max(purchase_date) as last_purchase,
                  count(distinct product_id) as distinct_products
           from transactions group by 1) t using (customer_id)
left join (select user_id as customer_id, count(*) as interactions from interactions group by 1) i
  using (customer_id)
left join (select customer_id, count(*) as discounts from discounts group by 1) d using (customer_id)""")
COHORT_RETENTION_SQL = _q(""",
m as (select distinct customer_id, date_trunc('month', purchase_date)::date as m from transactions),
f as (select customer_id, min(m) as cohort_month from m group by 1),
g as (select cohort_month, cast(datediff('month', cohort_month, m) as integer) as month_offset,
             count(*) as active
      from m join f using (customer_id) group by 1, 2)
select g.cohort_month, g.month_offset, s.active as cohort_size, g.active, g.active / s.active as retention
from g join g s on s.cohort_month = g.cohort_month and s.month_offset = 0""")
RFM_SCORES_SQL = _q(""",
per as (
  select customer_id, max(purchase_date) as last, count(*) as frequency,
         cast(coalesce(sum(purchase_amount_usd), 0) as decimal(20,2)) as monetary
  from transactions group by 1),
ref as (select max(purchase_date) + interval 1 day as r from transactions),
r as (select customer_id, cast(floor(epoch_us(ref.r - last) / 86400000000.0) as integer) as recency_days,
             frequency, monetary from per, ref)
select customer_id, recency_days, frequency, monetary,
  cast(floor(5 * (row_number() over (order by recency_days desc, customer_id) - 1) / count(*) over ()) + 1
       as integer) as r_score,
  cast(floor(5 * (row_number() over (order by frequency, customer_id) - 1) / count(*) over ()) + 1
       as integer) as f_score,
  cast(floor(5 * (row_number() over (order by monetary, customer_id) - 1) / count(*) over ()) + 1
       as integer) as m_score
from r""")

# ---------------------------------------------------------------- activity feed analyses

_FIRST = """
first_lines as (
  select * exclude (rn) from (
    select *, row_number() over (partition by source_file, line_no order by delivered_at) as rn
    from activity_feed) where rn = 1
),
typed_lines as (
  select *, """ + _time("time_stamp") + """ as event_time, """ + _uuid("product_id") + """ as pid
  from first_lines
)
"""


def _a(body: str) -> str:
    return WAREHOUSE_CTES + "," + _FIRST + body


DUPLICATE_ACTIVITY_LINES_SQL = """
select source_file, line_no, count(*) as copies, count(distinct delivered_at) as deliveries,
       count(distinct struct_pack(u := user_id, p := product_id, i := interaction_type, t := time_stamp)) = 1
         as same_content
from activity_feed group by 1, 2 having count(*) >= 2"""
LATE_ACTIVITY_REPORT_SQL = _a("""
select cast(event_time as date) as event_day, count(*) as lines,
       count(*) filter (where epoch_us(delivered_at) - epoch_us(event_time) > 3600000000) as late_over_1h,
       count(*) filter (where epoch_us(delivered_at) - epoch_us(event_time) > 86400000000) as late_over_1d,
       count(*) filter (where epoch_us(delivered_at) - epoch_us(event_time) > 604800000000) as late_over_7d,
       cast(floor(max(epoch_us(delivered_at) - epoch_us(event_time)) / 60000000) as bigint)
         as max_lateness_minutes
from typed_lines where event_time is not null group by 1""")
REPEAT_PURCHASES_SQL = _a("""
select user_id, pid as product_id, count(*) as purchases, count(distinct cast(event_time as date)) as days,
       min(event_time) as first_purchase, max(event_time) as last_purchase
from typed_lines
where interaction_type = 'Purchase' and event_time is not null and user_id is not null and pid is not null
group by 1, 2 having count(distinct cast(event_time as date)) >= 2""")
FUNNEL_CONVERSION_SQL = _a("""
, steps as (
  select distinct pid as product_id, user_id,
         replace(lower(trim(interaction_type, """ + _WS + """)), '_', ' ') as step
  from typed_lines where event_time is not null and user_id is not null and pid is not null)
select product_id, count(*) filter (where step = 'view') as viewers,
       count(*) filter (where step = 'add to cart') as carters,
       count(*) filter (where step = 'purchase') as buyers,
       case when count(*) filter (where step = 'view') > 0 then
         count(*) filter (where step = 'add to cart') / count(*) filter (where step = 'view') end as view_to_cart,
       case when count(*) filter (where step = 'add to cart') > 0 then
         count(*) filter (where step = 'purchase') / count(*) filter (where step = 'add to cart') end
         as cart_to_purchase
from steps where step in ('view', 'add to cart', 'purchase') group by 1""")
USER_SESSIONS_SQL = _a("""
, marked as (
  select user_id, event_time, pid,
         case when lag(event_time) over (partition by user_id order by event_time) is null
                or epoch_us(event_time) - epoch_us(lag(event_time) over (partition by user_id order by event_time))
                   > 1800000000 then 1 else 0 end as start
  from typed_lines where event_time is not null and user_id is not null),
numbered as (
  select *, cast(sum(start) over (partition by user_id order by event_time
                                  rows between unbounded preceding and current row) as integer) as s
  from marked),
fixed as (
  select user_id, event_time, pid, max(s) over (partition by user_id, event_time) as session_no from numbered)
select user_id, session_no, min(event_time) as session_start, max(event_time) as session_end,
       count(*) as events, count(distinct pid) as distinct_products
from fixed group by 1, 2""")

# ---------------------------------------------------------------- pre-load checks

OVERLONG_VALUES_SQL = " union all ".join(
    f"""select '{feed}' as feed, '{c}' as column_name, {c} as raw_text, {n} as max_length,
               cast(length(rtrim({c})) as integer) as length, count(*) as rows
        from {feed} where length(rtrim({c})) > {n} group by {c}"""
    for feed, cols in (("customer_feed", (("gender", 10), ("location", 255), ("subscription_status", 20),
                                          ("frequency_of_purchases", 20), ("payment_method", 50),
                                          ("shipping_type", 50), ("promo_code_used", 50))),
                       ("product_feed", (("product_name", 255), ("brand_name", 255), ("model_number", 500))))
    for c, n in cols)
DUPLICATE_KEYS_SQL = _q("""
select 'customers' as table_name, cast(customer_id as varchar) as key_text, count(*) as rows
from customer_candidates group by customer_id having count(*) > 1
union all
select 'products', product_id, count(*) from product_candidates group by product_id having count(*) > 1
union all
select 'product_variants', product_id || '|' || size || '|' || color, count(*) from (
  select distinct product_id, coalesce(size, 'Unknown') as size, coalesce(color, 'Unknown') as color,
         coalesce(quantity, 0) as stock_quantity
  from product_candidates) v
group by product_id, size, color having count(*) > 1""")

# ---------------------------------------------------------------- cleaning lookups

CLEAN_INTEGERS_SQL = " union all ".join(
    f"select distinct '{c}' as source_column, {c} as raw_text, {_int(c)} as value from {feed}"
    for feed, c in (("customer_feed", "age"), ("product_feed", "quantity"), ("product_feed", "stock")))
CLEAN_DECIMALS_SQL = " union all ".join(
    f"select distinct '{c}' as source_column, {c} as raw_text, cast({_dec(c, p)} as decimal(10,2)) as value "
    f"from {feed}"
    for feed, c, p in (("customer_feed", "purchase_amount_usd", 10), ("product_feed", "shipping_weight", 10),
                       ("customer_feed", "discount_applied", 5)))
CLEAN_RATINGS_SQL = f"select distinct review_rating as raw_text, {_rating('review_rating')} as review_rating " \
                    f"from customer_feed"
PARSE_EVENT_TIMES_SQL = f"select distinct time_stamp as raw_text, {_time('time_stamp')} as purchase_date " \
                        f"from activity_feed"
EXTRACT_PRICES_SQL = (
    "select distinct selling_price as raw_text, "
    + _dec("regexp_extract(selling_price, '\\$([0-9,]+\\.?[0-9]*)', 1)", 10)
    + " as selling_price from product_feed")
NORMALIZE_UUIDS_SQL = (
    "select raw_text, " + _uuid("raw_text") + " as canonical, regexp_full_match(raw_text, " + _UUID + ") as valid "
    "from (select product_id as raw_text from product_feed union select product_id from activity_feed "
    "union select product_id from lookup_pairs) where raw_text is not null")

# ---------------------------------------------------------------- checks and reports

NULL_KEYS_SQL = _q("""
select 'customers' as table_name, count(*) filter (where customer_id is null) as rows_with_null_key
from typed_customers
union all select 'products', count(*) filter (where product_id is null) from typed_products
union all select 'transactions', count(*) filter (where customer_id is null or product_id is null
                                                   or purchase_date is null) from joined
union all select 'product_variants', 0 from (select 1) t""")
ORPHAN_ROWS_SQL = _q("""
, ev as (select * from joined where not bad_raw)
select 'transactions' as child_table, 'customer_id' as fk_columns,
       count(*) filter (where customer_id is not null and customer_id not in (select customer_id from customers))
         as orphans from ev
union all select 'transactions', 'product_id',
       count(*) filter (where product_id is not null and product_id not in (select product_id from products)) from ev
union all select 'interactions', 'user_id',
       count(*) filter (where customer_id is not null and customer_id not in (select customer_id from customers))
       from ev
union all select 'interactions', 'product_id',
       count(*) filter (where product_id is not null and product_id not in (select product_id from products)) from ev
union all select 'product_variants', 'product_id', 0
union all select 'discounts', 'transaction_id,customer_id,product_id,purchase_date', 0""")
REJECT_COUNTS_SQL = _q("""
, rc as (
  select 'customers' as table_name,
         case when customer_id is null then 'null_key' else 'too_long' end as reason,
         'customer_feed' as source_feed, cast(c.customer_id as varchar) as source_key
  from customer_feed c
  where c.customer_id not between -2147483648 and 2147483647 or """ + " or ".join(
    _long(f"c.{c}", n) for c, n in (("gender", 10), ("location", 255), ("subscription_status", 20),
                                    ("frequency_of_purchases", 20))) + """
  union all
  select 'customers', 'duplicate_key', 'customer_feed', cast(customer_id as varchar) from (
    select customer_id, row_number() over (partition by customer_id order by """ + _nl(_C_COLS) + """) as rn
    from customer_candidates) where rn > 1
  union all
  select 'products', case when """ + _uuid("p.product_id") + """ is null then 'invalid_id' else 'too_long' end,
         'product_feed', p.product_id
  from product_feed p
  where """ + _uuid("p.product_id") + """ is null or """ + " or ".join(
    _long(f"p.{c}", n) for c, n in (("product_name", 255), ("brand_name", 255), ("model_number", 500))) + """
  union all
  select 'products', 'duplicate_key', 'product_feed', null from (
    select row_number() over (partition by product_id order by """ + _nl(_P_COLS) + """) as rn
    from product_candidates) where rn > 1
)
select table_name, reason, source_feed, count(*) as rows from (
  select * from rc
  union all
  select 'transactions', 'no_valid_time', 'activity_feed', null from events where purchase_date is null
  union all
  select 'transactions',
         case when bad_raw then 'invalid_id'
              when customer_id is null or product_id is null then 'null_key'
              when not coalesce(c_ok, false) then 'unknown_customer'
              when not coalesce(p_ok, false) then 'unknown_product' else 'too_long' end,
         'activity_feed', null
  from joined
  where bad_raw or customer_id is null or product_id is null or not coalesce(c_ok, false)
     or not coalesce(p_ok, false) or """ + " or ".join(
    _long(c, 50) for c in ("payment_method", "shipping_type", "promo_code_used")) + """
  union all
  select 'interactions',
         case when bad_raw then 'invalid_id'
              when customer_id is not null and not coalesce(c_ok, false) then 'unknown_customer'
              when product_id is not null and not coalesce(p_ok, false) then 'unknown_product'
              else 'too_long' end,
         'activity_feed', null
  from joined
  where bad_raw or (customer_id is not null and not coalesce(c_ok, false))
     or (product_id is not null and not coalesce(p_ok, false)) or """ + _long("payment_method", 50) + """
) group by 1, 2, 3""")

RUNNING_REVENUE_SQL = _q("""
, d as (select cast(purchase_date as date) as day, count(*) as sales,
               cast(coalesce(sum(purchase_amount_usd), 0) as decimal(20,2)) as revenue
        from transactions group by 1)
select day, revenue, cast(sum(sales) over (order by day) as bigint) as cumulative_sales,
       cast(sum(revenue) over (order by day) as decimal(38,2)) as cumulative_revenue,
       cast(sum(revenue) over (order by day range between interval 6 days preceding and current row)
            as decimal(38,2)) as revenue_7d
from d""")
LOCATION_SALES_SQL = _q("""
select lower(nfc_normalize(trim(location, """ + _WS + """))) as location_key, count(*) as customers,
       cast(sum(total_transactions) as bigint) as sales, cast(sum(total_spent) as decimal(20,2)) as revenue
from customer_sales_summary group by 1""")
CUSTOMER_PRODUCT_LOOKUP_SQL = _q("""
select * from transactions t
where exists (select 1 from lookup_pairs l
              where case when l.customer_id between -2147483648 and 2147483647
                         then cast(l.customer_id as integer) end = t.customer_id
                and """ + _uuid("l.product_id") + """ = t.product_id)""")
PREVIEW_TABLES_SQL = _q("""
select 'customers' as table_name, cast(row_number() over (order by customer_id) as integer) as position,
       cast(customer_id as varchar) as row_key from (select customer_id from customers order by 1 limit 5)
union all
select 'products', cast(row_number() over (order by product_id) as integer), product_id
from (select product_id from products order by 1 limit 5)
union all
select 'transactions', cast(row_number() over (order by transaction_id) as integer), cast(transaction_id as varchar)
from (select transaction_id from transactions order by 1 limit 5)""")
UPSERT_CUSTOMERS_SQL = _q("""
select * exclude (rn) from (
  select customer_id, age, gender, location, review_rating, subscription_status, frequency_of_purchases,
         delivered_at,
         row_number() over (partition by customer_id order by delivered_at desc, """ + _nl(_C_COLS) + """) as rn
  from customer_candidates
) where rn = 1""")
PRODUCT_PRICE_HISTORY_SQL = _q("""
, p as (
  select """ + _uuid("product_id") + """ as product_id, delivered_at,
         """ + _dec("regexp_extract(selling_price, '\\$([0-9,]+\\.?[0-9]*)', 1)", 10) + """ as price
  from product_feed),
o as (
  select *, lag(price) over w as prev, row_number() over w as rn
  from p where product_id is not null
  window w as (partition by product_id order by delivered_at, price nulls last))
select product_id, delivered_at as changed_at, prev as old_price, price as new_price
from o where rn = 1 or prev is distinct from price""")

# ---------------------------------------------------------------- history, profiles, estimates

_ATTRS = "age, gender, location, review_rating, subscription_status, frequency_of_purchases"
CUSTOMER_HISTORY_SQL = _q("""
, rows_ as (select distinct customer_id, """ + _ATTRS + """, delivered_at from customer_candidates),
marked as (
  select *, lag(struct_pack(""" + ", ".join(f"{a} := {a}" for a in _ATTRS.split(", ")) + """)) over w as prev,
         row_number() over w as rn
  from rows_ window w as (partition by customer_id order by delivered_at, """ + _nl(_ATTRS) + """)),
versions as (
  select customer_id, """ + _ATTRS + """, delivered_at as valid_from from marked
  where rn = 1 or prev is distinct from struct_pack(""" + ", ".join(f"{a} := {a}" for a in _ATTRS.split(", ")) + """))
select customer_id, cast(row_number() over w as integer) as version, """ + _ATTRS + """, valid_from,
       lead(valid_from) over w as valid_to, lead(valid_from) over w is null as is_current
from versions window w as (partition by customer_id order by valid_from)""")
UPSERT_PRODUCTS_SQL = _q("""
select * exclude (rn) from (
  select p.*, row_number() over (partition by product_id order by delivered_at desc, """ + _nl(_P_COLS) + """) as rn
  from (select """ + _P_COLS + """, delivered_at from (
          select """ + _uuid("product_id") + """ as product_id, """ + _fit("product_name", 255) + """ as product_name,
                 """ + _fit("brand_name", 255) + """ as brand_name, category,
                 """ + _dec("regexp_extract(selling_price, '\\$([0-9,]+\\.?[0-9]*)', 1)", 10) + """ as selling_price,
                 """ + _int("quantity") + """ as quantity, """ + _fit("model_number", 500) + """ as model_number,
                 """ + _dec("shipping_weight", 10) + """ as shipping_weight, product_url,
                 """ + _int("stock") + """ as stock, dimensions, color, size_quantity_variant as size,
                 product_description, delivered_at,
                 """ + " or ".join(_long(c, n) for c, n in (("product_name", 255), ("brand_name", 255),
                                                            ("model_number", 500))) + """ as too_long
          from product_feed) where product_id is not null and not too_long) p
) where rn = 1""")
APPROX_HEAVY_PRODUCTS_SQL = _a("""
, per as (select pid as product_id, count(*) as n from typed_lines where pid is not null group by 1)
select product_id, cast(n as double) as lines_estimate from per
where n >= 0.01 * (select sum(n) from per)""")
MARKET_BASKET_PAIRS_SQL = _q("""
, baskets as (select distinct customer_id, cast(purchase_date as date) as day, product_id from transactions),
nb as (select count(*) as b from (select distinct customer_id, day from baskets)),
item as (select product_id, count(*) as n from baskets group by 1),
pairs as (
  select a.product_id as product_a, c.product_id as product_b, count(*) as together
  from baskets a join baskets c on a.customer_id = c.customer_id and a.day = c.day and a.product_id < c.product_id
  group by 1, 2)
select product_a, product_b, together, together / b as support, together / ia.n as confidence_a_b,
       together / ib.n as confidence_b_a, (together / b) / ((ia.n / b) * (ib.n / b)) as lift
from pairs, nb, item ia, item ib
where ia.product_id = product_a and ib.product_id = product_b and together / b >= 0.001""")


def _profile_branch(feed: str, col: str, text: bool) -> str:
    blanks = f"count(*) filter (where trim({col}, {_WS}) = '')" if text else "0"
    lengths = (f"cast(min(length({col})) as integer), cast(max(length({col})) as integer)" if text
               else "cast(null as integer), cast(null as integer)")
    return (f"select '{feed}' as feed, '{col}' as column_name, count(*) as rows, count(*) - count({col}) as nulls, "
            f"{blanks} as blanks, count(distinct {col}) as distinct_values, {lengths} from {feed}")


FEED_QUALITY_PROFILE_SQL = " union all ".join(
    _profile_branch(feed, name, name not in TYPED_COLUMNS)
    for feed, headers in FEED_HEADERS.items() for _, name in headers)
DELIVERY_QUALITY_SQL = _q("""
select source_file, delivered_at, count(*) as lines, count(*) - count(distinct line_no) as copies,
       count(*) filter (where """ + _time("time_stamp") + """ is null) as undated,
       count(*) filter (where product_id is not null and """ + _uuid("product_id") + """ is null) as invalid_product,
       count(*) filter (where user_id is not null and user_id not in (select customer_id from customers))
         as unknown_customer
from activity_feed group by 1, 2""")
