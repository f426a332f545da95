"""Schemas of the records the library reads and writes."""

from pyspark.sql import types as T

# A line of the raw headline archive: headerless CSV, fixed columns.
RAW_NEWS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("time", T.StringType()),
])

# A processed headline, as written with a header.
PROCESSED_NEWS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("clean_title", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

# A landed topic message: its position in the topic, broker time and text.
MESSAGE = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The post record carried by each post message.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])

# The story record carried by each story message.
STORY_MESSAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("text", T.StringType()),
])

# The topic result table: one row per post.
TOPICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("topic_id", T.IntegerType()),
    T.StructField("topic_words", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

# The entity result table: one row per mention.
ENTITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("entity_text", T.StringType()),
    T.StructField("entity_label", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

# Column limits of the result tables.
POST_ID_MAX = 20
SUBREDDIT_MAX = 100
ENTITY_LABEL_MAX = 20
