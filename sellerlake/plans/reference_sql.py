"""DuckDB reference SQL for the packaged jobs, with their default parameters.

Each constant states, independently of the Spark code, what one job returns over
the input tables registered as views under their own names.  Tests compare the
jobs with these statements.  Shared building blocks (the warehouse dimension, the
order feeds) are common table expressions spliced into the statements that use them.
"""

from __future__ import annotations

import datetime as dt

from sellerlake.functions.lookups import COUNTRY_NAMES, SHIP_NAMES_EUROPE, STOCK_MARKET_TO_SALES_MARKET
from sellerlake.plans import defaults as D

START, END, AS_OF = D.START.isoformat(), D.END.isoformat(), D.AS_OF.isoformat()

# Unicode White_Space as an RE2 character class (RE2's \s lacks \v and the non-ASCII spaces).
WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def clean_sku(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '(?s)\\(.*', ''), '{WS}', '', 'g')"


def money(col: str) -> str:
    return f"TRY_CAST(trim({col}) AS DECIMAL(18,4))"


def rate(col: str) -> str:
    return f"TRY_CAST(trim({col}) AS DOUBLE)"


def preferred(actual: str, estimated: str) -> str:
    return (f"CASE WHEN {rate(actual)} IS NOT NULL AND {rate(actual)} <> 0 THEN {rate(actual)} "
            f"ELSE {rate(estimated)} END")


def label(col: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {whens} ELSE CAST({col} AS VARCHAR) END"


ORDER_STATUS = {1: "downloaded", 10: "to confirm", 20: "initialised", 30: "normal", 40: "pending",
                50: "partly shipped", 60: "shipped", 70: "closed", 80: "cancelled"}

WAREHOUSE_DIM_CTE = """
wdim AS (
  SELECT w.id AS warehouse_id, w.name AS warehouse_name, w.code AS warehouse_code, w.type,
         p.id AS real_warehouse_id, p.name AS real_warehouse_name, p.code AS real_warehouse_code,
         p.country AS country, p.enabled AS enabled, p.country || '仓' AS warehouse_label, w.create_time
  FROM warehouses w
  LEFT JOIN (SELECT * FROM warehouses WHERE registry = 'main' AND real_warehouse_id = id) p
    ON w.real_warehouse_id = p.id
  WHERE w.registry = 'main')"""

WAREHOUSE_DIM_SQL = f"WITH {WAREHOUSE_DIM_CTE} SELECT * FROM wdim"

ACCOUNT_DIM_CTE = f"""
acc AS (
  SELECT account_id, account_name,
         regexp_replace(lower(regexp_replace(account_name, '^{WS}+|{WS}+$', '', 'g')), '站$', '') AS account_name_eu
  FROM accounts),
acc_dim AS (
  SELECT account_id, account_name, account_name_eu,
         regexp_replace(account_name_eu, '[^\\x{{4E00}}-\\x{{9FFF}}]', '', 'g') AS site
  FROM acc)"""

ACCOUNT_DIM_SQL = f"WITH {ACCOUNT_DIM_CTE} SELECT * FROM acc_dim"


def overseas_lines_cte(start: str = START, end: str = END) -> str:
    return f"""
ov_o AS (
  SELECT s.*, wd.warehouse_name, wd.warehouse_label FROM shop_orders s JOIN wdim wd ON s.warehouse_id = wd.warehouse_id
  WHERE wd.type IN ('third', 'overseas') AND s.payment_time >= TIMESTAMP '{start}'
    AND s.payment_time < TIMESTAMP '{end}' AND s.order_status <> 80 AND s.refund_status <> 3),
ov_p AS (SELECT DISTINCT order_id, total_price AS p_total_price, true_shipping_fee, profit, estimated_profit,
                actual_profit, estimated_rate, actual_rate FROM order_profit),
ov_d AS (SELECT DISTINCT order_id, seller_sku, quantity, id FROM order_details),
ov_k AS (SELECT DISTINCT sku, order_detail_id, sales_status, quantity AS sku_quantity FROM order_skus),
ov_raw AS (
  SELECT CAST(o.payment_time AS DATE) AS pay_date, o.order_id, o.platform_code, o.account_id, o.ship_country,
         o.warehouse_id, o.warehouse_name, o.warehouse_label, o.payment_time,
         {label('o.order_status', ORDER_STATUS)} AS order_status_label,
         d.seller_sku, d.quantity AS listing_quantity,
         COALESCE({money('p.p_total_price')}, 0)::DECIMAL(18,4) AS order_total, p.true_shipping_fee,
         COALESCE(CASE WHEN {money('p.true_shipping_fee')} > 0 THEN {money('p.actual_profit')}
                       ELSE {money('p.profit')} END, 0)::DECIMAL(18,4) AS order_profit,
         k.sku, k.sku_quantity, k.sales_status
  FROM ov_o o LEFT JOIN ov_p p ON o.order_id = p.order_id LEFT JOIN ov_d d ON o.order_id = d.order_id
  LEFT JOIN ov_k k ON d.id = k.order_detail_id),
ov AS (
  SELECT pay_date, order_id, platform_code, account_id, ship_country, warehouse_id, warehouse_name, warehouse_label,
         payment_time, order_status_label, seller_sku, listing_quantity, order_total, true_shipping_fee,
         order_profit,
         CASE WHEN order_total = 0 THEN 0.0 ELSE CAST(order_profit AS DOUBLE) / CAST(order_total AS DOUBLE) END
           AS profit_rate,
         sku, sku_quantity, sales_status
  FROM ov_raw)"""


OVERSEAS_ORDER_LINES_SQL = f"WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()} SELECT * FROM ov"

CORE_CHECKS = """order_status IN (30, 50, 60, 70) AND order_type IN (1, 2, 3) AND payment_status = 1
  AND is_abnormal = 0 AND is_intercept = 0 AND refund_status IN (0, 2)"""


def ym_lines_cte(start: str = START, end: str = END) -> str:
    return f"""
ym_scope AS (
  SELECT warehouse_id, warehouse_label AS warehouse, real_warehouse_name FROM wdim
  WHERE type IN ('third', 'overseas') AND enabled = 1 AND country <> '中国'),
ym_o AS (
  SELECT s.*, sc.warehouse, sc.real_warehouse_name FROM shop_orders s JOIN ym_scope sc USING (warehouse_id)
  WHERE purchase_time >= TIMESTAMP '{start}' AND purchase_time < TIMESTAMP '{end}' AND {CORE_CHECKS}
    AND platform_status <> 'Canceled' AND total_price <> 0 AND NOT contains(order_id, '-RE')
    AND payment_time IS NOT NULL),
ym AS (
  SELECT CAST(o.payment_time AS DATE) AS pay_date, o.order_id, o.account_id, o.platform_code, o.ship_country,
         o.warehouse_id, o.warehouse, o.real_warehouse_name, o.purchase_time, d.seller_sku, k.sku,
         k.quantity AS sku_quantity, o.total_price, {money('p.profit')} AS profit,
         {preferred('p.actual_rate', 'p.estimated_rate')} AS profit_rate
  FROM ym_o o JOIN order_profit p ON o.order_id = p.order_id JOIN order_details d ON o.order_id = d.order_id
  JOIN order_skus k ON d.id = k.order_detail_id
  WHERE p.profit IS DISTINCT FROM '999999.9999')"""


YM_ORDER_LINES_SQL = f"WITH {WAREHOUSE_DIM_CTE}, {ym_lines_cte()} SELECT * FROM ym"


def tt_lines_cte(start: str = START, end: str = END) -> str:
    return f"""
tt_scope AS (
  SELECT id AS warehouse_id FROM warehouses WHERE registry = 'main' AND type_code IN (2, 3)
  UNION
  SELECT CAST('10000' || CAST(id AS VARCHAR) AS BIGINT) FROM warehouses WHERE registry = 'second' AND type_code = 8),
tt_o AS (
  SELECT * FROM shop_orders WHERE warehouse_id IN (SELECT warehouse_id FROM tt_scope)
    AND payment_status = 1 AND order_status <> 80
    AND ship_time >= TIMESTAMP '{start}' AND ship_time < TIMESTAMP '{end}'),
tt AS (
  SELECT CAST(o.payment_time AS DATE) AS pay_date, o.ship_time, o.order_id, o.account_id, o.platform_code,
         o.ship_country, o.warehouse_id, d.seller_sku, k.sku, k.quantity AS sku_quantity,
         d.total_price AS line_price, {preferred('p.actual_rate', 'p.estimated_rate')} AS profit_rate
  FROM tt_o o LEFT JOIN order_profit p ON o.order_id = p.order_id LEFT JOIN order_details d ON o.order_id = d.order_id
  LEFT JOIN order_skus k ON d.id = k.order_detail_id)"""


TT_ORDER_LINES_SQL = f"WITH {tt_lines_cte()} SELECT * FROM tt"

SHIP_NAME_MARKETS = {
    "United States": "us", "Russian Federation": "ru", "Mexico": "mx", "United Kingdom": "gb",
    "united kingdom": "gb", "Japan": "jp", "Australia": "au", "Canada": "ca", "Thailand": "th", "Malaysia": "my",
    "Vietnam": "vn", "Indonesia": "id", "Philippines": "ph"}


def _ship_market() -> str:
    eu = ", ".join("'" + n.replace("'", "''") + "'" for n in SHIP_NAMES_EUROPE)
    whens = " ".join(f"WHEN ship_country_name = '{k}' THEN '{v}'" for k, v in SHIP_NAME_MARKETS.items())
    return f"CASE WHEN ship_country_name IN ({eu}) THEN 'eu' {whens} END"


TT_MARKET_ORDER_LINES_SQL = f"""
WITH {WAREHOUSE_DIM_CTE},
o AS (
  SELECT *, {_ship_market()} AS market FROM shop_orders
  WHERE purchase_time >= TIMESTAMP '{START}' AND purchase_time < TIMESTAMP '{END}' AND order_status IN (30, 50, 60, 70)
    AND order_type IN (1, 2, 3) AND upper(platform_status) <> 'CANCELED' AND payment_status = 1 AND is_abnormal = 0
    AND is_intercept = 0 AND refund_status IN (0, 2) AND total_price <> 0 AND NOT contains(order_id, '-RE')
    AND order_id <> '' AND account_id <> 0
    AND warehouse_id IN (SELECT warehouse_id FROM wdim WHERE type IN ('third', 'overseas')))
SELECT o.order_id, o.platform_order_id, o.account_id, d.seller_sku, k.sku, o.platform_code, k.quantity,
       o.purchase_time, o.payment_time, CAST(o.payment_time AS DATE) AS pay_date, o.ship_country_name, o.market,
       o.warehouse_id, o.total_price, p.profit, {preferred('p.actual_rate', 'p.estimated_rate')} AS profit_rate
FROM o JOIN order_profit p ON o.order_id = p.order_id JOIN order_details d ON o.order_id = d.order_id
JOIN order_skus k ON d.id = k.order_detail_id
WHERE o.market IS NOT NULL"""

FBA_ORDER_LINES_SQL = f"""
SELECT o.order_id, o.account_id, CAST(o.purchase_time AS DATE) AS purchase_date, o.purchase_time, d.seller_sku,
       d.asin, d.quantity AS listing_quantity, k.sku, k.quantity AS sku_quantity
FROM shop_orders o JOIN order_details d ON o.order_id = d.order_id JOIN order_skus k ON k.order_detail_id = d.id
WHERE o.purchase_time >= TIMESTAMP '{START}' AND o.purchase_time < TIMESTAMP '{END}'
  AND o.platform_code = 'AMAZON' AND o.warehouse_id = 323 AND o.is_ship_process = 0
  AND o.order_status IN (30, 50, 60, 70) AND o.order_type IN (1, 2, 3) AND o.payment_status = 1
  AND o.is_abnormal = 0 AND o.is_intercept = 0 AND o.refund_status IN (0, 2)
  AND o.platform_status <> 'Canceled' AND d.quantity > 0"""

LISTING_CHECKS = """NOT contains(o.order_id, '-RE') AND o.platform_code = 'AMAZON' AND o.order_type IN (1, 2, 3)
  AND o.platform_status <> 'Canceled' AND o.refund_status IN (0, 2) AND o.order_status IN (30, 50, 60, 70)
  AND o.is_abnormal = 0 AND o.is_intercept = 0 AND o.total_price <> 0"""

SELLER_SKU_SALES_CTE = f"""
ss_rows AS (
  SELECT o.order_id, a.account_name_eu, d.seller_sku, d.asin, CAST(o.purchase_time AS DATE) AS day, d.id, d.quantity
  FROM shop_orders o JOIN order_details d ON o.order_id = d.order_id JOIN acc_dim a ON o.account_id = a.account_id
  WHERE o.purchase_time >= TIMESTAMP '{START}' AND o.purchase_time < TIMESTAMP '{END}' AND o.warehouse_id = 323
    AND {LISTING_CHECKS} AND d.quantity > 0 AND a.account_name_eu IS NOT NULL
    AND d.id IN (SELECT order_detail_id FROM order_skus)),
ss AS (
  SELECT order_id, account_name_eu, seller_sku, asin, day, CAST(arg_max(quantity, id) AS BIGINT) AS quantity
  FROM ss_rows GROUP BY ALL)"""

SELLER_SKU_SALES_SQL = f"WITH {ACCOUNT_DIM_CTE}, {SELLER_SKU_SALES_CTE} SELECT * FROM ss"

ASIN_FBM_ORDERS_SQL = f"""
WITH {ACCOUNT_DIM_CTE}
SELECT o.order_id, o.account_id, a.account_name, a.account_name_eu, o.purchase_time, d.seller_sku, d.asin,
       d.quantity, d.total_price
FROM shop_orders o JOIN acc_dim a ON o.account_id = a.account_id JOIN order_details d ON o.order_id = d.order_id
WHERE o.purchase_time >= TIMESTAMP '{START}' AND o.purchase_time < TIMESTAMP '{END}' AND {LISTING_CHECKS}
  AND o.warehouse_id IS NOT NULL AND o.is_ship_process IS NOT NULL
  AND NOT (o.warehouse_id = 323 AND o.is_ship_process = 0) AND d.quantity > 0"""

def ledger_cte(rows: str = "ss", first: str = "FBA", second: str = "FBM") -> str:
    return f"""
lg AS (
  SELECT order_id, seller_sku, channel, net_profit, sales,
         CASE WHEN sales <> 0 THEN CAST(net_profit AS DOUBLE) / CAST(sales AS DOUBLE) END AS net_rate
  FROM profit_ledger),
lg_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY channel, order_id, seller_sku
                                 ORDER BY net_rate ASC NULLS LAST, net_profit ASC NULLS LAST, sales ASC NULLS LAST)
           AS rn FROM lg) WHERE rn = 1),
attr AS (
  SELECT s.order_id, s.account_name_eu, s.seller_sku, s.asin, s.day, s.quantity,
         CASE WHEN a.net_rate IS NOT NULL THEN '{first}' WHEN m.net_rate IS NOT NULL THEN '{second}' ELSE 'neither'
         END AS ledger,
         CASE WHEN a.net_rate IS NOT NULL THEN a.net_profit WHEN m.net_rate IS NOT NULL THEN m.net_profit END
           AS net_profit,
         CASE WHEN a.net_rate IS NOT NULL THEN a.sales WHEN m.net_rate IS NOT NULL THEN m.sales END AS sales,
         CASE WHEN a.net_rate IS NOT NULL THEN a.net_rate WHEN m.net_rate IS NOT NULL THEN m.net_rate END AS net_rate
  FROM {rows} s
  LEFT JOIN (SELECT * FROM lg_best WHERE channel = '{first}') a
    ON s.order_id = a.order_id AND s.seller_sku = a.seller_sku
  LEFT JOIN (SELECT * FROM lg_best WHERE channel = '{second}') m
    ON s.order_id = m.order_id AND s.seller_sku = m.seller_sku)"""


LEDGER_CTE = ledger_cte()

ORDER_PROFIT_ATTRIBUTION_SQL = f"WITH {ACCOUNT_DIM_CTE}, {SELLER_SKU_SALES_CTE}, {LEDGER_CTE} SELECT * FROM attr"

PROMO = ", ".join(f"DATE '{d.isoformat()}'" for d in D.PROMOTION_DAYS)

CLASSIFIED_CTE = f"""
cls AS (
  SELECT *, CASE WHEN day IN ({PROMO}) THEN '活动日订单'
                 WHEN ledger = 'FBA' AND net_rate > 0 THEN 'FBA正利润订单'
                 WHEN ledger = 'FBA' THEN 'FBA负利润订单'
                 WHEN ledger = 'FBM' AND net_rate > 0 THEN 'FBM正利润订单'
                 WHEN ledger = 'FBM' THEN 'FBM负利润订单'
                 ELSE 'unattributed' END AS order_class
  FROM attr)"""

ORDER_CLASSIFICATION_SQL = f"""
WITH {ACCOUNT_DIM_CTE}, {SELLER_SKU_SALES_CTE}, {LEDGER_CTE}, {CLASSIFIED_CTE}
SELECT order_id, account_name_eu, seller_sku, asin, day, ledger, net_rate, order_class FROM cls"""

LISTING_CLASS_SUMMARY_SQL = f"""
WITH {ACCOUNT_DIM_CTE}, {SELLER_SKU_SALES_CTE}, {LEDGER_CTE}, {CLASSIFIED_CTE}
SELECT account_name_eu, seller_sku, order_class, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, CAST(sum(net_profit) AS DECIMAL(38,4)) AS net_profit
FROM cls GROUP BY ALL"""

# ---------------------------------------------------------------- per-row views

SKU_CLEANUP_SQL = f"SELECT request_no, sku, {clean_sku('sku')} AS clean_sku FROM audit_requests"

SITE_TO_COUNTRY = {"美东": "美国", "美西": "美国", "悉尼": "澳洲", "墨尔本": "澳洲", "捷克": "德国"}
FORWARDERS = {"美国": "货代A", "英国": "货代A", "法国": "货代A", "德国": "货代A", "澳洲": "货代A", "加拿大": "货代A",
              "俄罗斯": "货代B", "泰国": "货代C", "马来西亚": "货代C", "菲律宾": "货代C"}


def _case_text(col: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {whens} ELSE {default} END"


REQUESTS_CTE = f"""
req0 AS (SELECT request_no, {clean_sku('sku')} AS sku, site, note FROM audit_requests),
req1 AS (SELECT request_no, sku, site, {_case_text('site', SITE_TO_COUNTRY, 'site')} AS country, note
         FROM req0 WHERE sku IS NULL OR sku <> ''),
req AS (SELECT request_no, sku, site, country, {_case_text('country', FORWARDERS, 'NULL')} AS forwarder, note
        FROM req1)"""

AUDIT_REQUEST_NORMALISE_SQL = f"WITH {REQUESTS_CTE} SELECT * FROM req"

REG_COUNTRIES = {"US": "美国", "UK": "英国", "GB": "英国", "DE": "德国", "FR": "法国", "IT": "意大利", "SP": "西班牙",
                 "ES": "西班牙", "CZ": "捷克", "CS": "捷克", "ZH": "中国", "CN": "中国", "AU": "澳洲", "CA": "加拿大",
                 "RU": "俄罗斯", "TH": "泰国", "PH": "菲律宾", "MY": "马来西亚", "MX": "墨西哥", "JP": "日本"}
REG_STATUS = {1: "注册成功", 2: "注册失败", 3: "待注册", 4: "注册中"}

REGISTRATIONS_CTE = f"""
reg0 AS (
  SELECT sku, {_case_text('country_code', REG_COUNTRIES, 'country_code')} AS country, company AS forwarder,
         reg_id, reg_time, reg_status, message, remarks, return_reason,
         {label('reg_status', REG_STATUS)} AS status_label
  FROM registrations WHERE reg_status <> 0),
reg AS (
  SELECT sku, country, forwarder, reg_id, reg_time, status_label, message AS reg_message,
         CASE WHEN reg_status = 2 THEN
                CASE WHEN remarks IS NULL THEN status_label WHEN remarks <> '' THEN remarks
                     WHEN return_reason IS NULL THEN status_label WHEN return_reason <> '' THEN return_reason
                     ELSE message END
              ELSE status_label END AS reg_result
  FROM (SELECT *, row_number() OVER (PARTITION BY sku, country, forwarder
                                     ORDER BY reg_time DESC NULLS LAST, reg_id DESC) AS rn FROM reg0)
  WHERE rn = 1)"""

CUSTOMS_REGISTRATION_SQL = f"""
WITH {REQUESTS_CTE}, {REGISTRATIONS_CTE}
SELECT q.request_no, q.sku, q.country, q.forwarder, r.status_label, r.reg_message, r.reg_result, r.reg_time
FROM req q LEFT JOIN reg r ON q.sku = r.sku AND q.country = r.country AND q.forwarder = r.forwarder"""

REGISTRATION_LATEST_STREAM_SQL = f"""
WITH {REGISTRATIONS_CTE}
SELECT sku, country, forwarder, reg_id, reg_time, status_label, reg_result FROM reg"""

RISK_COUNTRIES = {"CA": "加拿大", "IT": "意大利", "FR": "法国", "WD": "全球", "AU": "澳洲", "JP": "日本", "PL": "波兰",
                  "BR": "巴西", "TR": "土耳其", "MX": "墨西哥", "AE": "阿联酋", "BE": "比利时", "DE": "德国",
                  "ES": "西班牙", "SG": "新加坡", "SE": "瑞典", "NL": "荷兰", "US": "美国", "SA": "沙特",
                  "UK": "英国", "GB": "英国", "CN": "中国", "RU": "俄罗斯", "TH": "泰国", "ID": "印尼"}
GRADE = "CASE risk_grade WHEN 'III' THEN '3' WHEN 'IV' THEN '4' WHEN 'V' THEN '5' END"

INFRINGEMENT_CTE = f"""
inf AS (
  SELECT DISTINCT sku, {_case_text('scope_code', RISK_COUNTRIES, "'未知国家'")} AS country, {GRADE} AS grade, reason
  FROM sku_risks WHERE record_type = 'infringement' AND is_del = 0 AND risk_grade IN ('III', 'IV', 'V')),
inf_sc AS (
  SELECT sku, country, array_to_string(list_sort(list(country || ':' || grade)), ' ') AS inf_info,
         CASE WHEN count(reason) > 0 THEN array_to_string(list_sort(list(reason) FILTER (reason IS NOT NULL)), ' ')
         END AS inf_reason
  FROM inf GROUP BY sku, country),
inf_g AS (SELECT DISTINCT sku, '全球侵权' AS global_flag FROM inf WHERE country = '全球')"""

INFRINGEMENT_FLAGS_SQL = f"""
WITH {REQUESTS_CTE}, {INFRINGEMENT_CTE}
SELECT q.request_no, q.sku, q.country, i.inf_info, i.inf_reason, g.global_flag
FROM req q LEFT JOIN inf_sc i ON q.sku = i.sku AND q.country = i.country LEFT JOIN inf_g g ON q.sku = g.sku"""

PROHIBITION_CTE = f"""
ban AS (
  SELECT sku, array_to_string(list_sort(list(scope_code || ':' || grade)), ' ') AS ban_info FROM (
    SELECT DISTINCT sku, scope_code, {GRADE} AS grade FROM sku_risks
    WHERE record_type = 'prohibition' AND is_del = 0 AND risk_grade IN ('III', 'IV', 'V')
      AND lower(scope_code) = 'all') GROUP BY sku)"""

PROHIBITED_FLAGS_SQL = f"""
WITH {REQUESTS_CTE}, {PROHIBITION_CTE}
SELECT q.request_no, q.sku, b.ban_info FROM req q LEFT JOIN ban b ON q.sku = b.sku"""


def count_or_one(col: str) -> str:
    return (f"CASE WHEN TRY_CAST(trim({col}) AS BIGINT) IS NULL OR TRY_CAST(trim({col}) AS BIGINT) = 0 THEN 1 "
            f"ELSE TRY_CAST(trim({col}) AS BIGINT) END")


PURCHASE_FACTS_CTE = f"""
facts AS (
  SELECT DISTINCT {clean_sku('sku')} AS sku, last_price, {count_or_one('starting_qty')} AS min_order,
         {count_or_one('inside_number')} AS carton_qty, box_size, box_weight,
         CAST(length AS DOUBLE) * CAST(width AS DOUBLE) * CAST(height AS DOUBLE) / 1000000 AS package_m3,
         is_drawback <> 0 AS rebate_eligible,
         CASE WHEN CAST(tax_rate AS DOUBLE) <> 0 AND CAST(last_price AS DOUBLE) <> 0 THEN
           500.0 / (CAST(tax_rate AS DOUBLE) / 100) * (1 + CAST(ticketed_point AS DOUBLE) / 100)
           / CAST(last_price AS DOUBLE) END AS rebate_min,
         CAST(ticketed_point AS DOUBLE) / 100 AS invoice_point, maintain_ticketed_point <> 0 AS points_maintained,
         supplier_code
  FROM products)"""

PURCHASE_ATTRIBUTES_SQL = f"""
WITH {REQUESTS_CTE}, {PURCHASE_FACTS_CTE}
SELECT q.request_no, q.sku, f.last_price, f.min_order, f.carton_qty, f.box_size, f.box_weight, f.package_m3,
       f.rebate_eligible, f.rebate_min, f.invoice_point, f.points_maintained, f.supplier_code
FROM req q LEFT JOIN facts f ON q.sku = f.sku"""

SUPPLIERS = ", ".join(f"'{s}'" for s in D.CORPORATE_SUPPLIERS)

SUPPLIER_PAYMENT_FLAG_SQL = f"""
SELECT DISTINCT {clean_sku('sku')} AS sku, supplier_code,
       CASE WHEN supplier_code IN ({SUPPLIERS}) THEN 'required' ELSE 'not required' END AS payment_flag
FROM products WHERE {clean_sku('sku')} <> ''"""

LINES_CTE = """
line_b AS (SELECT sku, bool_or(COALESCE(develop_source IN (14, 15, 22), false)) AS b FROM products GROUP BY sku)"""


def business_line(sku_col: str) -> str:
    return (f"(CASE WHEN (SELECT b FROM line_b WHERE line_b.sku = {sku_col}) THEN 'line_b' ELSE 'default' END)")


DEVELOPMENT_SOURCE_SQL = f"""
WITH {LINES_CTE}
SELECT s.sku, CASE WHEN l.b THEN 'line_b' ELSE 'default' END AS business_line
FROM (SELECT DISTINCT sku FROM order_skus) s LEFT JOIN line_b l ON s.sku = l.sku"""

EFFECTIVE_ORDER_PROFIT_SQL = f"""
SELECT order_id, price, effective_profit,
       CASE WHEN price = 0 THEN 0.0 ELSE CAST(effective_profit AS DOUBLE) / CAST(price AS DOUBLE) END AS profit_rate
FROM (SELECT order_id, COALESCE({money('total_price')}, 0)::DECIMAL(18,4) AS price,
             COALESCE(CASE WHEN {money('true_shipping_fee')} > 0 THEN {money('actual_profit')}
                           ELSE {money('profit')} END, 0)::DECIMAL(18,4) AS effective_profit
      FROM order_profit)"""

PREFERRED_PROFIT_RATE_SQL = f"""
SELECT order_id, actual_rate, estimated_rate, {preferred('actual_rate', 'estimated_rate')} AS preferred_rate
FROM order_profit"""

LISTING_IDENTIFIER_SPLIT_SQL = """
WITH x AS (
  SELECT id, item_id, split_part(item_id, '@', 1) AS prefix,
         CASE WHEN strpos(item_id, '@') > 0 THEN substr(item_id, strpos(item_id, '@') + 1) END AS sku,
         string_split(split_part(item_id, '@', 1), '$') AS parts
  FROM order_details),
y AS (
  SELECT *, (item_id IS NOT NULL AND strpos(item_id, '@') > 0 AND len(parts) >= 3
             AND strpos(parts[3], '-') > 0) AS ok FROM x)
SELECT id, item_id, CASE WHEN ok THEN prefix END AS prefix, CASE WHEN ok THEN parts[1] END AS account,
       CASE WHEN ok THEN sku END AS sku, CASE WHEN ok THEN parts[2] END AS seller_sku,
       CASE WHEN ok THEN substr(parts[3], strpos(parts[3], '-') + 1) END AS asin
FROM y"""

LAUNCH_MONTH_NORMALISE_SQL = """
WITH x AS (
  SELECT sku, launch_month, string_split(launch_month, '-') AS parts FROM products),
y AS (
  SELECT sku, launch_month, len(parts) AS n, TRY_CAST(parts[1] AS INTEGER) AS y, TRY_CAST(parts[2] AS INTEGER) AS m,
         TRY_CAST(parts[3] AS INTEGER) AS d FROM x)
SELECT sku, launch_month,
       CASE WHEN n = 3 AND y IS NOT NULL AND m >= 1 AND d IS NOT NULL THEN
         TRY_CAST(printf('%04d-%02d-%02d', y + (m - 1) // 12, (m - 1) % 12 + 1, d) AS DATE) END AS launch_date
FROM y"""

DISPATCH_ISO_WEEK_SQL = """
SELECT order_id, ship_time,
       CASE WHEN ship_time IS NOT NULL THEN printf('%d-%02d', isoyear(ship_time), week(ship_time)) END AS week_label
FROM shop_orders"""

DAY_SPINE_SQL = """
SELECT order_id, CAST(unnest(generate_series(CAST(purchase_time AS DATE), CAST(ship_time AS DATE) - 1,
                                             INTERVAL 1 DAY)) AS DATE) AS day
FROM shop_orders WHERE ship_time IS NOT NULL AND CAST(ship_time AS DATE) > CAST(purchase_time AS DATE)"""

MONTH_SPINE_SQL = """
SELECT order_id, CAST(unnest(generate_series(date_trunc('month', purchase_time),
        greatest(date_trunc('month', purchase_time), date_trunc('month', payment_time) - INTERVAL 1 MONTH),
        INTERVAL 1 MONTH)) AS DATE) AS month_start
FROM shop_orders WHERE purchase_time IS NOT NULL AND payment_time IS NOT NULL"""

SHIP_COUNTRY_CANONICAL_SQL = f"""
WITH c AS (SELECT ship_country, count(*) AS orders FROM shop_orders GROUP BY ship_country),
u AS (SELECT ship_country, orders, upper(regexp_replace(ship_country, '^{WS}+|{WS}+$', '', 'g')) AS up FROM c)
SELECT ship_country,
       CASE WHEN up = '' THEN NULL ELSE {_case_text('up', {"EAST": "US", "SYD": "AU", "UK": "GB", "SP": "ES",
                                                            "CS": "CZ", "ZH": "CN", "PO": "PL", "ST": "SA"}, 'up')}
       END AS country_code, orders
FROM u"""

ORDER_STATUS_LABELS_SQL = f"""
SELECT order_id, {label('order_status', ORDER_STATUS)} AS status_label,
       {label('order_type', {1: 'online', 2: 'offline', 3: 'top-up payment', 4: 'resend', 5: 'pre-port resend',
                             6: 'virtual shipment'})} AS type_label,
       {label('refund_status', {0: 'none', 1: 'in progress', 2: 'partial', 3: 'full'})} AS refund_label
FROM shop_orders"""

ORDER_VALIDITY_FLAGS_SQL = f"""
WITH {WAREHOUSE_DIM_CTE},
ov_ids AS (SELECT warehouse_id FROM wdim WHERE type IN ('third', 'overseas')),
ym_ids AS (SELECT warehouse_id FROM wdim WHERE type IN ('third', 'overseas') AND enabled = 1 AND country <> '中国'),
tt_ids AS (
  SELECT id AS warehouse_id FROM warehouses WHERE registry = 'main' AND type_code IN (2, 3)
  UNION SELECT CAST('10000' || CAST(id AS VARCHAR) AS BIGINT) FROM warehouses
  WHERE registry = 'second' AND type_code = 8)
SELECT order_id,
  COALESCE(platform_code = 'AMAZON' AND warehouse_id = 323 AND is_ship_process = 0 AND {CORE_CHECKS}
           AND platform_status <> 'Canceled', false) AS fba,
  COALESCE(order_status <> 80 AND refund_status <> 3, false)
    AND COALESCE(warehouse_id IN (SELECT warehouse_id FROM ov_ids), false) AS overseas,
  COALESCE({CORE_CHECKS} AND upper(platform_status) <> 'CANCELED' AND total_price <> 0
           AND NOT contains(order_id, '-RE') AND order_id <> '' AND account_id <> 0, false)
    AND COALESCE(warehouse_id IN (SELECT warehouse_id FROM ov_ids), false) AS tt_market,
  COALESCE({CORE_CHECKS} AND platform_status <> 'Canceled' AND total_price <> 0
           AND NOT contains(order_id, '-RE'), false)
    AND COALESCE(warehouse_id IN (SELECT warehouse_id FROM ym_ids), false) AS ym,
  COALESCE(payment_status = 1 AND order_status <> 80, false)
    AND COALESCE(warehouse_id IN (SELECT warehouse_id FROM tt_ids), false) AS tt,
  COALESCE(warehouse_id = 323 AND {LISTING_CHECKS.replace('o.', '')}, false) AS listing
FROM shop_orders"""

# ---------------------------------------------------------------- stock and sales

PRICE_CTE = """
price_max AS (SELECT sku, max(last_price) AS price FROM products GROUP BY sku),
price40 AS (SELECT sku, CASE WHEN COALESCE(price, 0) = 0 THEN 40 ELSE price END AS price FROM price_max)"""

DAILY_SKU_VOLUME_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()}, {PRICE_CTE}
SELECT v.pay_date, v.sku, v.ship_country, v.units, v.month, p.price AS last_price
FROM (SELECT pay_date, sku, ship_country, CAST(COALESCE(sum(sku_quantity), 0) AS BIGINT) AS units,
             strftime(pay_date, '%Y-%m') AS month
      FROM ov WHERE sku IS NOT NULL AND pay_date IS NOT NULL AND ship_country IS NOT NULL GROUP BY ALL) v
LEFT JOIN price_max p ON v.sku = p.sku"""

EXPORT_BY_EXTENSION_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()}
SELECT pay_date, sku, ship_country, CAST(COALESCE(sum(sku_quantity), 0) AS BIGINT) AS units,
       strftime(pay_date, '%Y-%m') AS month
FROM ov WHERE sku IS NOT NULL AND pay_date IS NOT NULL AND ship_country IS NOT NULL GROUP BY ALL"""

DAILY_VOLUME_STREAM_SQL = EXPORT_BY_EXTENSION_SQL

STORED_TABLE_REPORT_SQL = f"""
SELECT sku, ship_country, strftime(min(pay_date), '%Y-%m-%d') AS first_day, strftime(max(pay_date), '%Y-%m-%d') AS last_day,
       CAST(sum(units) AS BIGINT) AS units
FROM ({EXPORT_BY_EXTENSION_SQL}) WHERE pay_date < DATE '{AS_OF}' AND units > 0
GROUP BY sku, ship_country HAVING max(pay_date) + 60 <= DATE '{AS_OF}'"""

CLOUD_STOCK_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()},
pairs AS (SELECT DISTINCT sku, warehouse_id FROM ov WHERE sku IS NOT NULL AND warehouse_id IS NOT NULL),
st AS (SELECT sku, warehouse_id, sum(available_stock) AS s FROM stock_levels WHERE cargo_owner_id = {D.OWNER_ID}
       GROUP BY ALL)
SELECT p.sku, p.warehouse_id, CAST(COALESCE(st.s, 0) AS BIGINT) AS available_stock
FROM pairs p LEFT JOIN st ON p.sku = st.sku AND p.warehouse_id = st.warehouse_id"""

FOUR_STAGE_CTE = f"""
fs_rows AS (
  SELECT sku, destination_warehouse, COALESCE(purchase_in_transit, 0) AS pit, COALESCE(hub_stock, 0) AS hub,
         COALESCE(overseas_in_transit, 0) AS oit, COALESCE(overseas_stock, 0) AS os
  FROM stock_levels),
wname AS (SELECT name, min(country) AS country FROM warehouses WHERE registry = 'main' GROUP BY name),
fs_units AS (
  SELECT r.sku, CASE WHEN w.country IN ('捷克', '德国', '法国', '意大利', '西班牙') THEN '欧洲' ELSE w.country END
           AS market,
         sum(pit) AS pit, sum(hub) AS hub, sum(oit) AS oit, sum(os) AS os
  FROM fs_rows r LEFT JOIN wname w ON r.destination_warehouse = w.name
  WHERE pit + hub + oit + os > 0 GROUP BY ALL),
{LINES_CTE.strip()},
{PRICE_CTE.strip()},
fsv AS (
  SELECT CASE WHEN l.b THEN 'line_b' ELSE 'default' END AS business_line, u.sku, u.market,
         CAST(pit + hub + oit + os AS BIGINT) AS total_units,
         CAST(pit AS DOUBLE) * CAST(COALESCE(p.price, 40) AS DOUBLE) / 10000 AS purchase_in_transit_value,
         CAST(hub AS DOUBLE) * CAST(COALESCE(p.price, 40) AS DOUBLE) / 10000 AS hub_value,
         CAST(oit AS DOUBLE) * CAST(COALESCE(p.price, 40) AS DOUBLE) / 10000 AS overseas_in_transit_value,
         CAST(os AS DOUBLE) * CAST(COALESCE(p.price, 40) AS DOUBLE) / 10000 AS overseas_value,
         CAST(pit + hub + oit + os AS DOUBLE) * CAST(COALESCE(p.price, 40) AS DOUBLE) / 10000 AS total_value
  FROM fs_units u LEFT JOIN price40 p ON u.sku = p.sku LEFT JOIN line_b l ON u.sku = l.sku)"""

FOUR_STAGE_STOCK_VALUE_SQL = f"WITH {FOUR_STAGE_CTE} SELECT * FROM fsv"


def feeds_cte() -> str:
    return f"""
feeds AS (
  SELECT 'main' AS feed, pay_date, order_id, sku, ship_country, warehouse_label AS warehouse,
         sku_quantity AS quantity, CAST(NULL AS INTEGER) AS sku_quantity, profit_rate FROM ov
  UNION ALL
  SELECT 'ym', pay_date, order_id, sku, ship_country, warehouse, NULL, sku_quantity, profit_rate FROM ym
  UNION ALL
  SELECT 'tt', pay_date, order_id, sku, ship_country, NULL, sku_quantity, NULL, profit_rate FROM tt)"""


ALL_FEEDS = f"{WAREHOUSE_DIM_CTE}, {overseas_lines_cte()}, {ym_lines_cte()}, {tt_lines_cte()}, {feeds_cte()}"

CROSS_FEED_COGS_SQL = f"""
WITH {ALL_FEEDS}, {PRICE_CTE}, {LINES_CTE}
SELECT f.sku, CAST(sum(COALESCE(quantity, sku_quantity)) AS BIGINT) AS units,
       CAST(CAST(sum(COALESCE(COALESCE(quantity, sku_quantity), 0)) AS DECIMAL(38,4))
            * COALESCE(any_value(p.price), 0) AS DECIMAL(38,4)) AS cogs,
       CASE WHEN any_value(l.b) THEN 'line_b' ELSE 'default' END AS business_line
FROM feeds f LEFT JOIN price_max p ON f.sku = p.sku LEFT JOIN line_b l ON f.sku = l.sku
WHERE f.pay_date > DATE '{D.COGS_AFTER.isoformat()}' AND f.sku IS NOT NULL
GROUP BY f.sku"""

SALES_EUROPE = ", ".join(f"'{c}'" for c in ["DE", "FR", "AT", "IE", "ES", "BE", "BG", "NL", "CZ", "SK", "IT", "HU",
                                            "NO", "PT", "SE", "PL", "CH", "SI", "LU", "HR", "GR", "MT", "FI", "LV",
                                            "CY", "RO", "DK", "TR", "EE"])


def sales_market(col: str) -> str:
    code = f"(CASE upper({col}) WHEN 'EAST' THEN 'US' WHEN 'SYD' THEN 'AU' WHEN 'UK' THEN 'GB' ELSE upper({col}) END)"
    return (f"(CASE WHEN {code} IN ({SALES_EUROPE}) THEN '欧洲' WHEN {code} IN ('AU', 'NZ') THEN '澳洲' "
            f"ELSE {code} END)")


def high_margin_cte(start: str, end: str) -> str:
    return f"""
hm AS (
  SELECT sku, pay_date, market, CAST(sum(qty) AS BIGINT) AS units FROM (
    SELECT sku, pay_date, {sales_market('ship_country')} AS market, COALESCE(quantity, sku_quantity) AS qty
    FROM feeds WHERE pay_date >= DATE '{start}' AND pay_date < DATE '{end}' AND profit_rate >= 0.28)
  WHERE qty IS NOT NULL AND market IS NOT NULL GROUP BY ALL)"""


HIGH_MARGIN_DAILY_SALES_SQL = f"WITH {ALL_FEEDS}, {high_margin_cte(START, END)} SELECT * FROM hm"

VEL_LO = (D.AS_OF - dt.timedelta(days=30)).isoformat()

VELOCITY_CTE = f"""
vel AS (
  SELECT sku, market, COALESCE(sum(units) FILTER (rk <= 7), 0) / 7.0 AS velocity_7,
         CAST(sum(units) AS BIGINT) AS total_units
  FROM (SELECT *, row_number() OVER (PARTITION BY sku, market ORDER BY pay_date DESC) AS rk FROM hm)
  GROUP BY sku, market)"""

SELLING_DAY_VELOCITY_SQL = f"WITH {ALL_FEEDS}, {high_margin_cte(VEL_LO, AS_OF)}, {VELOCITY_CTE} SELECT * FROM vel"

DATED_SNAPSHOT_SQL = f"""
WITH {ALL_FEEDS}, {high_margin_cte(VEL_LO, AS_OF)}, {VELOCITY_CTE}
SELECT DATE '{AS_OF}' AS snapshot_date, sku, market, velocity_7, total_units FROM vel"""

PROFITABLE_VOLUME_BY_MARKET_SQL = f"""
WITH {ALL_FEEDS}, {PRICE_CTE}, {LINES_CTE},
pv AS (
  SELECT CASE lower(ship_country) WHEN 'east' THEN 'us' WHEN 'syd' THEN 'au' ELSE lower(ship_country) END AS market,
         sku, COALESCE(quantity, sku_quantity) AS qty, profit_rate
  FROM feeds WHERE pay_date >= DATE '{START}' AND pay_date < DATE '{END}')
SELECT v.market, v.sku, CAST(sum(qty) AS BIGINT) AS units,
       CAST(COALESCE(sum(qty) FILTER (profit_rate > 0.16), 0) AS BIGINT) AS profitable_units,
       any_value(p.price) AS last_price, CASE WHEN any_value(l.b) THEN 'line_b' ELSE 'default' END AS business_line
FROM pv v LEFT JOIN price_max p ON v.sku = p.sku LEFT JOIN line_b l ON v.sku = l.sku
WHERE v.market IS NOT NULL GROUP BY v.market, v.sku"""

MARKET_MONTHLY_SALES_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()}
SELECT strftime(pay_date, '%Y-%m') AS month, {sales_market('ship_country')} AS market, warehouse_label,
       CAST(COALESCE(sum(sku_quantity), 0) AS BIGINT) AS units, count(*) AS lines,
       count(DISTINCT order_id) AS orders
FROM ov WHERE pay_date IS NOT NULL AND {sales_market('ship_country')} IS NOT NULL
GROUP BY ALL"""

MARGIN_LO = VEL_LO
MARGIN_7 = (D.AS_OF - dt.timedelta(days=7)).isoformat()

MARGIN_VELOCITY_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte(MARGIN_LO, AS_OF)}, {REQUESTS_CTE},
mv AS (
  SELECT sku, country, avg(profit_rate) AS mean_rate,
         CASE WHEN sum(order_total) <> 0 THEN CAST(sum(order_profit) AS DOUBLE) / CAST(sum(order_total) AS DOUBLE)
         END AS weighted_rate,
         sum(sku_quantity) FILTER (pay_date >= DATE '{MARGIN_7}') / 7.0 AS velocity_7
  FROM (SELECT *, CASE replace(warehouse_label, '仓', '') WHEN '捷克' THEN '德国' WHEN '澳大利亚' THEN '澳洲'
                  ELSE replace(warehouse_label, '仓', '') END AS country
        FROM ov WHERE pay_date >= DATE '{MARGIN_LO}' AND pay_date < DATE '{AS_OF}')
  GROUP BY sku, country),
j AS (
  SELECT q.request_no, q.sku, q.country, m.mean_rate, m.weighted_rate, COALESCE(m.velocity_7, 0.0) AS velocity_7
  FROM req q LEFT JOIN mv m ON q.sku = m.sku AND q.country = m.country)
SELECT *, CASE WHEN velocity_7 >= 10 THEN 'E.10+' WHEN velocity_7 >= 4 THEN 'D.[4-10)'
               WHEN velocity_7 >= 2 THEN 'C.[2-4)' WHEN velocity_7 >= 1 THEN 'B.[1-2)'
               WHEN velocity_7 >= 0 THEN 'A.[0-1)' END AS velocity_band
FROM j"""

OVERSEAS_REFRESH_COLUMNS = ("pay_date, order_id, account_id, ship_country, warehouse_id, warehouse_label, seller_sku, "
                            "order_total, order_profit, profit_rate, sku, sku_quantity")

OVERSEAS_ORDER_REFRESH_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()}
SELECT {OVERSEAS_REFRESH_COLUMNS} FROM ov"""

PERIOD_RESULT_CACHE_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()}
SELECT pay_date, order_id, sku, sku_quantity, order_profit, profit_rate FROM ov"""

ORDER_LINE_STREAM_SQL = PERIOD_RESULT_CACHE_SQL

YM_MONTHLY_BACKFILL_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {ym_lines_cte(D.FIRST_MONTH.isoformat(), D.LAST_MONTH.replace(month=3).isoformat())}
SELECT pay_date, order_id, purchase_time, warehouse, sku, sku_quantity, profit_rate FROM ym"""

TT_ORDER_REFRESH_SQL = f"""
WITH {tt_lines_cte()}
SELECT pay_date, ship_time, order_id, sku, sku_quantity, line_price, profit_rate FROM tt WHERE pay_date IS NOT NULL"""

SHARDED_ORDER_LANDING_SQL = f"""
SELECT order_id, shard, purchase_time, account_id, warehouse_id, total_price FROM shop_orders
WHERE order_id IS NOT NULL AND purchase_time >= TIMESTAMP '{START}' AND purchase_time < TIMESTAMP '{END}'
  AND shard IN ('live', 'archive', 'y2023')"""

ORDER_INPUT_VALIDATION_SQL = f"""
SELECT 'order_null_time' AS rule, 'shop_orders' AS table_name, count(*) AS violations FROM shop_orders
  WHERE purchase_time IS NULL OR payment_time IS NULL
UNION ALL SELECT 'ship_before_purchase', 'shop_orders', count(*) FROM shop_orders WHERE ship_time < purchase_time
UNION ALL SELECT 'detail_orphan', 'order_details', count(*) FROM order_details d
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = d.order_id)
UNION ALL SELECT 'sku_orphan', 'order_skus', count(*) FROM order_skus k
  WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.id = k.order_detail_id)
UNION ALL SELECT 'sku_repeat', 'order_skus', (SELECT count(*) FROM order_skus)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_skus))
UNION ALL SELECT 'profit_sentinel', 'order_profit', count(*) FROM order_profit WHERE profit = '999999.9999'
UNION ALL SELECT 'profit_unparsable', 'order_profit', count(*) FROM order_profit WHERE
  {' OR '.join(f"(trim({c}) <> '' AND TRY_CAST(trim({c}) AS DOUBLE) IS NULL)" for c in
               ['total_price', 'true_shipping_fee', 'profit', 'estimated_profit', 'actual_profit', 'estimated_rate',
                'actual_rate'])}
UNION ALL SELECT 'ledger_repeat', 'profit_ledger', (SELECT count(*) FROM profit_ledger)
  - (SELECT count(*) FROM (SELECT DISTINCT channel, order_id, seller_sku FROM profit_ledger))"""

TABLE_FACTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 1 AS exists, count(*) AS row_count FROM {t}" for t in
     ["shop_orders", "order_details", "order_skus", "order_profit", "profit_ledger", "warehouses", "accounts",
      "products", "stock_levels", "audit_requests", "registrations", "sku_risks"]]
    + ["SELECT 'clearance_periods', 0, CAST(NULL AS BIGINT)"])


FBM_LISTING_SALES_SQL = f"""
WITH {ACCOUNT_DIM_CTE},
fbm AS ({ASIN_FBM_ORDERS_SQL.replace(f"WITH {ACCOUNT_DIM_CTE}", "")})
SELECT account_name_eu, seller_sku, asin, CAST(purchase_time AS DATE) AS day,
       CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(38,4)) AS sales
FROM fbm GROUP BY ALL"""

STOCK_COVER_DAYS_SQL = f"""
WITH {WAREHOUSE_DIM_CTE}, {overseas_lines_cte()}, {FOUR_STAGE_CTE},
sold AS (
  SELECT sku, market, COALESCE(sum(sku_quantity), 0) AS sold FROM (
    SELECT sku, {sales_market('ship_country')} AS market, sku_quantity FROM ov
    WHERE pay_date >= DATE '{VEL_LO}' AND pay_date < DATE '{AS_OF}')
  WHERE sku IS NOT NULL AND market IS NOT NULL GROUP BY ALL),
stock AS (
  SELECT sku, market, CAST(sum(total_units) AS BIGINT) AS stock_units FROM (
    SELECT sku, {_case_text('market', {"美国": "US", "英国": "GB", "加拿大": "CA", "墨西哥": "MX", "日本": "JP",
                                       "俄罗斯": "RU", "泰国": "TH", "菲律宾": "PH", "中国": "CN",
                                       "澳大利亚": "澳洲"}, 'market')} AS market, total_units FROM fsv)
  WHERE market IS NOT NULL GROUP BY ALL)
SELECT st.sku, st.market, st.stock_units, CAST(COALESCE(s.sold, 0) AS BIGINT) AS units_30,
       CAST(COALESCE(s.sold, 0) AS DOUBLE) / 30 AS daily_units,
       CASE WHEN COALESCE(s.sold, 0) > 0 THEN CAST(st.stock_units AS DOUBLE) / (CAST(s.sold AS DOUBLE) / 30) END
         AS cover_days
FROM stock st LEFT JOIN sold s ON st.sku = s.sku AND st.market = s.market"""

ROUTE_WEEK_LEAD_TIMES_SQL = """
SELECT route_key, week_label, max(days) AS lead_days FROM (
  SELECT (CASE WHEN ship_country = 'Middle East' THEN 'UAE' ELSE ship_country END) || platform_code
           || CAST(order_type AS VARCHAR) AS route_key,
         printf('%d-%02d', isoyear(purchase_time), week(purchase_time)) AS week_label,
         CAST(floor(date_diff('microsecond', purchase_time, ship_time) / 86400000000) AS INTEGER) AS days
  FROM shop_orders)
WHERE route_key IS NOT NULL GROUP BY ALL"""


FBM_ORDER_PROFIT_ATTRIBUTION_SQL = f"""
WITH {ACCOUNT_DIM_CTE},
fbm AS ({ASIN_FBM_ORDERS_SQL.replace(f"WITH {ACCOUNT_DIM_CTE}", "")}),
fbm_rows AS (
  SELECT order_id, account_name_eu, seller_sku, asin, CAST(purchase_time AS DATE) AS day,
         CAST(quantity AS BIGINT) AS quantity FROM fbm),
{ledger_cte("fbm_rows", "FBM", "FBA")}
SELECT * FROM attr"""


WAREHOUSE_STOCK_AGEING_SQL = f"""
WITH c AS (
  SELECT DISTINCT sku, warehouse_id, snapshot_time, greatest(available_stock, 0) AS n FROM stock_snapshots
  WHERE cargo_owner_id = {D.OWNER_ID} AND snapshot_time < TIMESTAMP '{AS_OF}' AND available_stock IS NOT NULL),
a AS (
  SELECT *, greatest(n - COALESCE(lag(n) OVER w, 0), 0) AS came,
         greatest(COALESCE(lag(n) OVER w, 0) - n, 0) AS went
  FROM c WINDOW w AS (PARTITION BY sku, warehouse_id ORDER BY snapshot_time)),
-- Units are numbered as they arrive; those numbered up to all that ever left are gone.
r AS (
  SELECT *, sum(came) OVER (PARTITION BY sku, warehouse_id ORDER BY snapshot_time) AS last_unit,
         sum(went) OVER (PARTITION BY sku, warehouse_id) AS gone FROM a)
SELECT sku, warehouse_id, CAST(date_diff('day', CAST(snapshot_time AS DATE), DATE '{AS_OF}') AS INTEGER) AS age_days,
       CAST(sum(last_unit - greatest(last_unit - came, gone)) AS BIGINT) AS units
FROM r WHERE last_unit > greatest(last_unit - came, gone) GROUP BY ALL"""

STOCK_MOVEMENT_STREAM_SQL = """
WITH c AS (
  SELECT DISTINCT sku, warehouse_id, cargo_owner_id, snapshot_time, greatest(available_stock, 0) AS n FROM stock_snapshots
  WHERE available_stock IS NOT NULL),
d AS (SELECT *, n - COALESCE(lag(n) OVER (PARTITION BY sku, warehouse_id, cargo_owner_id ORDER BY snapshot_time), 0) AS change FROM c)
SELECT sku, warehouse_id, cargo_owner_id, strftime(snapshot_time, '%Y-%m') AS month,
       CAST(sum(CASE WHEN change > 0 THEN change ELSE 0 END) AS BIGINT) AS units_in,
       CAST(sum(CASE WHEN change < 0 THEN -change ELSE 0 END) AS BIGINT) AS units_out, arg_max(n, snapshot_time) AS closing_units
FROM d GROUP BY ALL"""

STOCK_COMPLIANCE_EXPOSURE_SQL = f"""
WITH {REGISTRATIONS_CTE}, {INFRINGEMENT_CTE}, {PROHIBITION_CTE}, {PRICE_CTE},
held AS (
  SELECT {clean_sku('s.sku')} AS sku,
         CASE w.country WHEN '捷克' THEN '德国' WHEN '澳大利亚' THEN '澳洲' ELSE w.country END AS country,
         CAST(sum(s.available_stock) AS BIGINT) AS units
  FROM stock_levels s JOIN warehouses w ON s.warehouse_id = w.id AND w.registry = 'main'
  WHERE s.available_stock > 0 AND w.country IS NOT NULL GROUP BY ALL)
SELECT h.sku, h.country, h.units, h.units * CAST(COALESCE(p.price, 40) AS DOUBLE) AS stock_value, r.status_label,
       r.reg_result, i.inf_info, i.inf_reason, g.global_flag, b.ban_info
FROM held h LEFT JOIN price40 p ON h.sku = p.sku
LEFT JOIN reg r ON h.sku = r.sku AND h.country = r.country
  AND r.forwarder = {_case_text('h.country', FORWARDERS, 'NULL')}
LEFT JOIN inf_sc i ON h.sku = i.sku AND h.country = i.country LEFT JOIN inf_g g ON h.sku = g.sku
LEFT JOIN ban b ON h.sku = b.sku
WHERE h.sku <> '' AND (r.status_label = '注册失败' OR i.inf_info IS NOT NULL OR g.global_flag IS NOT NULL
                       OR b.ban_info IS NOT NULL)"""


def canonical_country(col: str) -> str:
    up = f"upper(regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g'))"
    aliases = {"EAST": "US", "SYD": "AU", "UK": "GB", "SP": "ES", "CS": "CZ", "ZH": "CN", "PO": "PL", "ST": "SA"}
    return f"nullif({_case_text(up, aliases, up)}, '')"


INFRINGING_LISTING_SALES_SQL = f"""
WITH rec AS (
  SELECT {clean_sku('sku')} AS sku, {canonical_country('scope_code')} AS code, CAST({GRADE} AS INTEGER) AS grade
  FROM sku_risks WHERE record_type = 'infringement' AND is_del = 0 AND risk_grade IN ('III', 'IV', 'V')),
sold AS (
  SELECT row_number() OVER () AS line, o.order_id, o.account_id, d.seller_sku, {clean_sku('k.sku')} AS sku,
         {canonical_country('o.ship_country')} AS country_code, COALESCE(k.quantity, 0) AS quantity
  FROM shop_orders o JOIN order_details d ON o.order_id = d.order_id
  JOIN (SELECT DISTINCT order_detail_id, sku, quantity, sales_status FROM order_skus) k ON k.order_detail_id = d.id
  WHERE o.purchase_time >= TIMESTAMP '{VEL_LO}' AND o.purchase_time < TIMESTAMP '{AS_OF}' AND o.order_status <> 80),
hit AS (
  SELECT s.line, max(r.grade) AS grade, bool_or(r.code = 'WD') AS worldwide
  FROM sold s JOIN rec r ON s.sku = r.sku AND (r.code = 'WD' OR r.code = s.country_code) WHERE s.sku <> '' GROUP BY s.line)
SELECT account_id, seller_sku, sku, country_code,
       {_case_text('country_code', COUNTRY_NAMES, 'NULL')} AS country_name, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders, max(grade) AS max_grade, bool_or(worldwide) AS worldwide
FROM sold JOIN hit USING (line) GROUP BY account_id, seller_sku, sku, country_code"""


def whole_count(col: str) -> str:
    return f"greatest(COALESCE(ceil(TRY_CAST(trim({col}) AS DECIMAL(38,18))), 1), 1)"


PURCHASE_PLAN_SQL = f"""
WITH {ALL_FEEDS}, {high_margin_cte(VEL_LO, AS_OF)}, {FOUR_STAGE_CTE},
top AS (
  SELECT sku, market, sum(units) AS units
  FROM (SELECT *, row_number() OVER (PARTITION BY sku, market ORDER BY pay_date DESC) AS rk FROM hm)
  WHERE rk <= 7 AND sku IS NOT NULL GROUP BY ALL),
stock AS (
  SELECT sku, {_case_text('market', STOCK_MARKET_TO_SALES_MARKET, 'market')} AS market, sum(total_units) AS units
  FROM fsv GROUP BY ALL),
need AS (
  SELECT t.sku, CAST(sum(greatest(ceil(CAST(t.units * 90 - COALESCE(s.units, 0) * 7 AS DOUBLE) / 7), 0)) AS BIGINT) AS need_qty
  FROM top t LEFT JOIN stock s ON t.sku = s.sku AND t.market = s.market GROUP BY t.sku),
terms AS (
  SELECT n.sku, p.supplier_code, n.need_qty, CAST({whole_count('p.starting_qty')} AS BIGINT) AS min_order,
         CAST({whole_count('p.inside_number')} AS BIGINT) AS carton_qty,
         CAST(COALESCE(nullif(p.last_price, 0), 40) AS DOUBLE) AS price
  FROM need n LEFT JOIN products p ON n.sku = p.sku WHERE n.need_qty > 0)
SELECT sku, supplier_code, need_qty, min_order, carton_qty, order_qty, order_qty * price AS order_value
FROM (SELECT *, CAST(ceil(greatest(need_qty, min_order) / carton_qty) * carton_qty AS BIGINT) AS order_qty FROM terms)"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL (default parameters)."""
    return {
        "warehouse_dim": WAREHOUSE_DIM_SQL,
        "account_dim": ACCOUNT_DIM_SQL,
        "overseas_order_lines": OVERSEAS_ORDER_LINES_SQL,
        "ym_order_lines": YM_ORDER_LINES_SQL,
        "tt_order_lines": TT_ORDER_LINES_SQL,
        "tt_market_order_lines": TT_MARKET_ORDER_LINES_SQL,
        "fba_order_lines": FBA_ORDER_LINES_SQL,
        "seller_sku_sales": SELLER_SKU_SALES_SQL,
        "asin_fbm_orders": ASIN_FBM_ORDERS_SQL,
        "order_profit_attribution": ORDER_PROFIT_ATTRIBUTION_SQL,
        "order_classification": ORDER_CLASSIFICATION_SQL,
        "listing_class_summary": LISTING_CLASS_SUMMARY_SQL,
        "sku_cleanup": SKU_CLEANUP_SQL,
        "audit_request_normalise": AUDIT_REQUEST_NORMALISE_SQL,
        "customs_registration": CUSTOMS_REGISTRATION_SQL,
        "registration_latest_stream": REGISTRATION_LATEST_STREAM_SQL,
        "infringement_flags": INFRINGEMENT_FLAGS_SQL,
        "prohibited_flags": PROHIBITED_FLAGS_SQL,
        "purchase_attributes": PURCHASE_ATTRIBUTES_SQL,
        "supplier_payment_flag": SUPPLIER_PAYMENT_FLAG_SQL,
        "development_source": DEVELOPMENT_SOURCE_SQL,
        "effective_order_profit": EFFECTIVE_ORDER_PROFIT_SQL,
        "preferred_profit_rate": PREFERRED_PROFIT_RATE_SQL,
        "listing_identifier_split": LISTING_IDENTIFIER_SPLIT_SQL,
        "launch_month_normalise": LAUNCH_MONTH_NORMALISE_SQL,
        "dispatch_iso_week": DISPATCH_ISO_WEEK_SQL,
        "day_spine": DAY_SPINE_SQL,
        "month_spine": MONTH_SPINE_SQL,
        "ship_country_canonical": SHIP_COUNTRY_CANONICAL_SQL,
        "order_status_labels": ORDER_STATUS_LABELS_SQL,
        "order_validity_flags": ORDER_VALIDITY_FLAGS_SQL,
        "daily_sku_volume": DAILY_SKU_VOLUME_SQL,
        "export_by_extension": EXPORT_BY_EXTENSION_SQL,
        "daily_volume_stream": DAILY_VOLUME_STREAM_SQL,
        "cloud_stock": CLOUD_STOCK_SQL,
        "four_stage_stock_value": FOUR_STAGE_STOCK_VALUE_SQL,
        "cross_feed_cogs": CROSS_FEED_COGS_SQL,
        "high_margin_daily_sales": HIGH_MARGIN_DAILY_SALES_SQL,
        "selling_day_velocity": SELLING_DAY_VELOCITY_SQL,
        "dated_snapshot": DATED_SNAPSHOT_SQL,
        "profitable_volume_by_market": PROFITABLE_VOLUME_BY_MARKET_SQL,
        "market_monthly_sales": MARKET_MONTHLY_SALES_SQL,
        "margin_velocity": MARGIN_VELOCITY_SQL,
        "overseas_order_refresh": OVERSEAS_ORDER_REFRESH_SQL,
        "period_result_cache": PERIOD_RESULT_CACHE_SQL,
        "order_line_stream": ORDER_LINE_STREAM_SQL,
        "ym_monthly_backfill": YM_MONTHLY_BACKFILL_SQL,
        "tt_order_refresh": TT_ORDER_REFRESH_SQL,
        "sharded_order_landing": SHARDED_ORDER_LANDING_SQL,
        "order_input_validation": ORDER_INPUT_VALIDATION_SQL,
        "table_facts": TABLE_FACTS_SQL,
        "warehouse_stock_ageing": WAREHOUSE_STOCK_AGEING_SQL,
        "stock_compliance_exposure": STOCK_COMPLIANCE_EXPOSURE_SQL,
        "infringing_listing_sales": INFRINGING_LISTING_SALES_SQL,
        "purchase_plan": PURCHASE_PLAN_SQL,
        "stock_movement_stream": STOCK_MOVEMENT_STREAM_SQL,
        "stored_table_report": STORED_TABLE_REPORT_SQL,
        "fbm_listing_sales": FBM_LISTING_SALES_SQL,
        "stock_cover_days": STOCK_COVER_DAYS_SQL,
        "route_week_lead_times": ROUTE_WEEK_LEAD_TIMES_SQL,
        "fbm_order_profit_attribution": FBM_ORDER_PROFIT_ATTRIBUTION_SQL,
    }
