"""Business lookup values: code labels, country names, sites, forwarders and market schemes.

These are the seller's own conventions; results depend on them exactly, so they are
stated here once, in plain text, and turned into map literals or small broadcast
dimensions by ``sellerlake.functions.codes``.
"""

from __future__ import annotations

# Order status codes and their labels.
ORDER_STATUS_LABELS = {
    1: "downloaded", 10: "to confirm", 20: "initialised", 30: "normal", 40: "pending",
    50: "partly shipped", 60: "shipped", 70: "closed", 80: "cancelled",
}

# Order type codes and their labels.
ORDER_TYPE_LABELS = {
    1: "online", 2: "offline", 3: "top-up payment", 4: "resend", 5: "pre-port resend", 6: "virtual shipment",
}

# Refund status codes and their labels.
REFUND_LABELS = {0: "none", 1: "in progress", 2: "partial", 3: "full"}

# Customs registration status codes and their labels (0, unregistered, is filtered out before decoding).
REGISTRATION_STATUS_LABELS = {1: "注册成功", 2: "注册失败", 3: "待注册", 4: "注册中"}

# Logistics station codes to site names, in the order the seller's site list gives them.
SITE_CODE_NAMES = {
    "it": "意大利", "es": "西班牙", "gb": "英国", "id": "印度尼西亚", "ar": "阿根廷", "co": "哥伦比亚",
    "west": "美西", "ph": "菲律宾", "th": "泰国", "my": "马来西亚", "br": "巴西", "RU": "俄罗斯", "pl": "波兰",
    "vn": "越南", "east": "美东", "ca": "加拿大", "cl": "智利", "jp": "日本", "pe": "秘鲁", "sa": "沙特",
    "mx": "墨西哥", "uy": "乌拉圭", "ae": "阿联酋", "mel": "墨尔本", "south": "美南", "fr": "法国", "de": "德国",
    "sg": "新加坡", "syd": "悉尼",
}

# Audit request site to country; a site not listed is its own country.
SITE_TO_COUNTRY = {
    "美东": "美国", "美西": "美国", "美国": "美国",
    "悉尼": "澳洲", "墨尔本": "澳洲", "澳洲": "澳洲",
    "捷克": "德国", "德国": "德国",
    "加拿大": "加拿大", "英国": "英国", "俄罗斯": "俄罗斯", "墨西哥": "墨西哥", "菲律宾": "菲律宾", "泰国": "泰国",
}

# Country to freight forwarder for audit requests; other countries have none.
COUNTRY_TO_FORWARDER = {
    "美国": "货代A", "英国": "货代A", "法国": "货代A", "德国": "货代A", "澳洲": "货代A", "加拿大": "货代A",
    "俄罗斯": "货代B",
    "泰国": "货代C", "马来西亚": "货代C", "菲律宾": "货代C",
}

# Registration country codes to country names (case counts); other codes keep their code.
REGISTRATION_COUNTRY_NAMES = {
    "US": "美国", "UK": "英国", "GB": "英国", "DE": "德国", "FR": "法国", "IT": "意大利",
    "SP": "西班牙", "ES": "西班牙", "CZ": "捷克", "CS": "捷克", "ZH": "中国", "CN": "中国",
    "AU": "澳洲", "CA": "加拿大", "RU": "俄罗斯", "TH": "泰国", "PH": "菲律宾", "MY": "马来西亚",
    "MX": "墨西哥", "JP": "日本",
}

# Risk record scope codes to country names; anything else is UNKNOWN_COUNTRY.
RISK_SCOPE_COUNTRY_NAMES = {
    "CA": "加拿大", "IT": "意大利", "FR": "法国", "WD": "全球", "AU": "澳洲", "JP": "日本", "PL": "波兰",
    "BR": "巴西", "TR": "土耳其", "MX": "墨西哥", "AE": "阿联酋", "BE": "比利时", "DE": "德国",
    "ES": "西班牙", "SG": "新加坡", "SE": "瑞典", "NL": "荷兰", "US": "美国", "SA": "沙特",
    "UK": "英国", "GB": "英国", "CN": "中国", "RU": "俄罗斯", "TH": "泰国", "ID": "印尼",
}
UNKNOWN_COUNTRY = "未知国家"
WORLDWIDE = "全球"
WORLDWIDE_FLAG = "全球侵权"

# Risk grades counted as high risk, with the number shown for each.
HIGH_RISK_GRADES = {"III": "3", "IV": "4", "V": "5"}

# Ship-country aliases and city codes to canonical ISO codes (applied after trim and upper-case).
COUNTRY_CODE_ALIASES = {
    "EAST": "US", "SYD": "AU",
    "UK": "GB", "SP": "ES", "CS": "CZ", "ZH": "CN", "PO": "PL", "ST": "SA",
}

# Country codes to Chinese country names, older codes beside the ISO ones.
COUNTRY_NAMES = {
    "US": "美国", "IT": "意大利", "SP": "西班牙", "FR": "法国", "DE": "德国", "UK": "英国", "JP": "日本", "CA": "加拿大",
    "MX": "墨西哥", "AU": "澳大利亚", "IN": "印度", "AE": "阿联酋", "SG": "新加坡", "NL": "荷兰", "BR": "巴西", "SA": "沙特",
    "SE": "瑞典", "PL": "波兰", "TR": "土耳其", "ZH": "中国", "VN": "越南", "UY": "乌拉圭", "TH": "泰国", "RU": "俄罗斯",
    "PH": "菲律宾", "PE": "秘鲁", "MY": "马来西亚", "ID": "印度尼西亚", "GB": "英国", "ES": "西班牙", "CZ": "捷克",
    "CS": "捷克", "CN": "中国", "CL": "智利", "BE": "比利时", "AR": "阿根廷", "AQ": "南极", "CO": "哥伦比亚", "DB": "迪拜",
    "PO": "波兰", "ST": "沙特", "AT": "奥地利", "IE": "爱尔兰", "BG": "保加利亚", "SK": "斯洛伐克", "RO": "罗马尼亚",
    "CY": "塞浦路斯", "HU": "匈牙利", "NO": "挪威", "PT": "葡萄牙", "CH": "瑞士", "SI": "斯洛文尼亚", "LU": "卢森堡",
    "HR": "克罗地亚", "GR": "希腊", "MT": "马耳他", "FI": "芬兰", "LV": "拉脱维亚", "DK": "丹麦", "NZ": "新西兰",
    "EE": "爱沙尼亚", "GG": "大件云仓(美国,欧洲)",
}

# English ship-country names to market codes for the TT market feed; any other name drops the order.
SHIP_NAME_MARKETS = {
    "United States": "us", "Russian Federation": "ru", "Mexico": "mx",
    "United Kingdom": "gb", "united kingdom": "gb", "Japan": "jp", "Australia": "au", "Canada": "ca",
    "Thailand": "th", "Malaysia": "my", "Vietnam": "vn", "Indonesia": "id", "Philippines": "ph",
}
# English ship-country names, as spelled in the order system, that fold into the market "eu".
SHIP_NAMES_EUROPE = [
    "Spain", "Italy", "Germany", "Romania", "Slovakia", "Lithuania", "Hungary", "Malta",
    "Denmark", "Portugal", "Czech Republic", "Greece", "Netherlands", "Poland", "Austria", "Belgium", "France",
    "Slovenia", "Finland", "Bulgaria", "Ireland", "Latvia", "Estonia", "Sweden", "Norway", "Serbia", "Croatia",
    "Luxembourg", "Turkey", "Switzerland", "Cyprus", "POLAND", "FRANCE", "spain", "Czech republic", "NETHERLANDS",
    "slovenia", "France, Metropolitan", "POland", "Bosnia and Herzegovina", "GERMANY", "Monaco",
]

# Sales scheme: country codes folded into the Europe market; AU and NZ fold into Oceania.
SALES_EUROPE_CODES = [
    "DE", "FR", "AT", "IE", "ES", "BE", "BG", "NL", "CZ", "SK", "IT", "HU", "NO", "PT", "SE", "PL", "CH",
    "SI", "LU", "HR", "GR", "MT", "FI", "LV", "CY", "RO", "DK", "TR", "EE",
]
SALES_OCEANIA_CODES = ["AU", "NZ"]
EUROPE = "欧洲"
OCEANIA = "澳洲"

# Warehouse scheme: warehouse countries folded into the Europe market for stock value.
WAREHOUSE_EUROPE_COUNTRIES = ["捷克", "德国", "法国", "意大利", "西班牙"]

# Warehouse market names relabelled to sales-market codes when stock meets sales.
STOCK_MARKET_TO_SALES_MARKET = {
    "美国": "US", "英国": "GB", "加拿大": "CA", "墨西哥": "MX", "日本": "JP", "俄罗斯": "RU",
    "泰国": "TH", "菲律宾": "PH", "中国": "CN", "澳大利亚": "澳洲",
}

# Account scheme: site names folded into Europe when matching listings across regional accounts.
ACCOUNT_EUROPE_SITES = ["德国", "法国", "西班牙", "意大利", "波兰", "荷兰", "土耳其", "比利时", "瑞典"]

# Audit scheme: warehouse-label countries read as another market before grouping margins.
AUDIT_COUNTRY_ALIASES = {"捷克": "德国", "澳大利亚": "澳洲"}

# Development source codes that belong to the second business line.
LINE_B_SOURCES = [14, 15, 22]
LINE_B, DEFAULT_LINE = "line_b", "default"

# Order classes.
PROMOTION_DAY_CLASS = "活动日订单"
FBA_POSITIVE, FBA_NEGATIVE = "FBA正利润订单", "FBA负利润订单"
FBM_POSITIVE, FBM_NEGATIVE = "FBM正利润订单", "FBM负利润订单"
UNATTRIBUTED = "unattributed"

# Logistics review status codes and their labels; unknown codes keep their digits.
LOGISTICS_ATTR_REVIEW = {1: "待审核", 2: "已审核"}
LOGISTICS_SHIPPING_REVIEW = {0: "待审核", 1: "审核通过", 2: "审核不通过"}
LOGISTICS_RISK = {0: "未知", 1: "无风险", 2: "可能有风险", 3: "中度风险", 4: "高风险"}
LOGISTICS_LISTING_ATTR = {0: "待设置", 1: "带电订单", 2: "敏感订单", 3: "普货订单", 4: "不可发", 6: "非固体"}
LOGISTICS_INSPECTION = {0: "未确定", 1: "不商检", 2: "商检"}
LOGISTICS_FUMIGATION = {0: "未确定", 1: "不熏蒸", 2: "熏蒸"}

# Clearance day bands: left-closed lower bounds and their labels.
CLEARANCE_BANDS = [
    (0, "A 0"), (1, "B 1"), (2, "C 2--5"), (5, "D 5--10"), (10, "E 10--15"),
    (15, "F 15--20"), (20, "G 20--25"), (25, "H 25--30"), (30, "I 30+"),
]

# Seven-day velocity bands: left-closed lower bounds and their labels.
VELOCITY_BANDS = [(0, "A.[0-1)"), (1, "B.[1-2)"), (2, "C.[2-4)"), (4, "D.[4-10)"), (10, "E.10+")]

# Sentinel profit written by the order system when a profit could not be computed.
PROFIT_SENTINEL = "999999.9999"
