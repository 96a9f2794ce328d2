"""Declared schemas of the shop's input tables and of the report tables it writes."""

from __future__ import annotations

USER_VISIT_ACTION = (
    "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, "
    "pay_product_ids string, city_id bigint, action_id bigint"
)
USER_INFO = (
    "user_id bigint, username string, name string, age int, professional string, city string, sex string"
)
PRODUCT_INFO = "product_id bigint, product_name string, extend_info string"
CITY_INFO = "city_id bigint, city_name string, province string, area string, area_level string"
ANALYSIS_TASK = (
    "task_id bigint, task_name string, create_time string, start_time string, finish_time string, "
    "task_type string, task_status string, task_param string"
)
AD_CLICK_MESSAGE = (
    "topic string, kafka_partition int, kafka_offset bigint, msg_key string, msg_value string, "
    "published_at timestamp"
)
NOTE_LINES = "value string"
REVIEW_CORPUS = "label int, sentence string"
SEG_DICTIONARY = "word string, kind string"
KV_CHANGES = (
    "seq bigint, ts timestamp, key string, member string, op string, value double, expires_at timestamp"
)

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "analysis_task": ANALYSIS_TASK,
    "ad_click_message": AD_CLICK_MESSAGE,
    "note_lines": NOTE_LINES,
    "review_corpus": REVIEW_CORPUS,
    "seg_dictionary": SEG_DICTIONARY,
    "kv_changes": KV_CHANGES,
}

# A parsed ad click, as ingested from the ad-click topic.
AD_CLICK = (
    "kafka_partition int, kafka_offset bigint, event_time timestamp, date string, province string, "
    "city string, user_id bigint, ad_id bigint, published_at timestamp"
)

# Avro record of an exported product: four required strings whose default is the text "null".
PRODUCT_AVRO_SCHEMA = """{
  "type": "record",
  "name": "product",
  "namespace": "shoplens.export",
  "fields": [
    {"name": "product_id", "type": "string", "default": "null"},
    {"name": "company_name", "type": "string", "default": "null"},
    {"name": "product_info", "type": "string", "default": "null"},
    {"name": "direction", "type": "string", "default": "null"}
  ]
}"""
