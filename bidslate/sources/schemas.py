"""Declared schemas for the inputs and for the tables and files shared between runs."""

_COHORT_SCHEMA = (
    "country_code string, domain string, device_category string, rtt_category string"
)

LOG_SCHEMAS = {
    "auctions": (
        "server_time bigint, placement_id string, iso string, page_url string, kvps array<string>, partition_date date"
    ),
    "wins": "auction_id string, placement_id string, bidder string, cpm bigint, partition_date date",
    "page_hits": "session_id string, device_class string, os string, partition_date date",
}

LOOKUP_SCHEMAS = {
    "bidder_positions": "position bigint, bidder string",
    "mask_statuses": "mask_value string, status string",
    "country_map": "geo_country string, geo_continent string",
    "status_overrides": "bidder string, valid_from date, valid_to date, from_status string, to_status string",
    "device_rules": "priority bigint, device_class string, os string, device_category string",
    "rtt_bands": "device_category string, lo bigint, hi bigint, rtt_category string",
    "public_suffixes": "rule string",
}

STATISTICS_SCHEMAS = {
    "bidder_stats": (
        f"date date, bidder string, status string, {_COHORT_SCHEMA}, "
        "session_count bigint, wins bigint, revenue_units bigint, revenue_sq_units decimal(38, 0)"
    ),
    "traffic_stats": f"date date, {_COHORT_SCHEMA}, session_count bigint",
}

RULE_FILE_SCHEMA = (
    f"date date, config_level bigint, {_COHORT_SCHEMA}, bidders_text string"
)
