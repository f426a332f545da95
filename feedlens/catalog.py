"""Every report by name, for running jobs from the command line."""

from __future__ import annotations

from feedlens.plans import backfill, cohorts, entities, headlines, posts, stories, terms, topic_store, topics
from feedlens.streaming import headline_flow
from feedlens.streaming import headlines as headline_streams
from feedlens.streaming import posts as post_streams
from feedlens.streaming import stories as story_streams
from feedlens.streaming import topics as topic_streams

REPORTS = {
    # headlines
    "enrich_headlines": headlines.enrich_headlines,
    "headline_sentiment_counts": headlines.headline_sentiment_counts,
    "headline_kpis": headlines.headline_kpis,
    "headline_top_keywords": headlines.headline_top_keywords,
    "headline_keyword_counts": headlines.headline_keyword_counts,
    "headline_article_feed": headlines.headline_article_feed,
    "serve_headline_records": headlines.serve_headline_records,
    "headline_preview": headlines.headline_preview,
    "headline_sentiment_whole_words": headlines.headline_sentiment_whole_words,
    "headline_csv_roundtrip": headlines.headline_csv_roundtrip,
    "headline_sentiment_by_day": headlines.headline_sentiment_by_day,
    "keyword_trend_by_day": headlines.keyword_trend_by_day,
    "approx_top_headline_keywords": headlines.approx_top_headline_keywords,
    "headline_domain_counts": headlines.headline_domain_counts,
    "feed_to_served_headlines": headline_flow.feed_to_served_headlines,
    # posts
    "decode_post_messages": posts.decode_post_messages,
    "validate_post_rows": posts.validate_post_rows,
    "first_post_per_id": posts.first_post_per_id,
    "post_edit_history": posts.post_edit_history,
    "subreddit_post_counts": posts.subreddit_post_counts,
    "approx_distinct_posts_per_subreddit": posts.approx_distinct_posts_per_subreddit,
    "post_batch_sizes": posts.post_batch_sizes,
    "post_cohorts": cohorts.post_cohorts,
    "backfill_post_results": backfill.backfill_post_results,
    # stories
    "poll_heads": stories.poll_heads,
    "ingest_story_feed": stories.ingest_story_feed,
    "decode_story_messages": stories.decode_story_messages,
    "unique_story_messages": stories.unique_story_messages,
    "story_first_seen": stories.story_first_seen,
    "latest_story_state": stories.latest_story_state,
    "fetch_retry_outcomes": stories.fetch_retry_outcomes,
    "story_delivery_audit": stories.story_delivery_audit,
    "story_echo_in_posts": stories.story_echo_in_posts,
    "restore_headline_times": stories.restore_headline_times,
    "approx_story_score_quantiles": stories.approx_story_score_quantiles,
    # terms
    "clean_post_text": terms.clean_post_text,
    "post_tokens": terms.post_tokens,
    "post_term_counts": terms.post_term_counts,
    "post_vocabulary": terms.post_vocabulary,
    "hashed_term_counts": terms.hashed_term_counts,
    "post_term_idf": terms.post_term_idf,
    "post_tfidf": terms.post_tfidf,
    "hashed_post_tfidf": terms.hashed_post_tfidf,
    "subreddit_top_terms": terms.subreddit_top_terms,
    "approx_term_doc_freq": terms.approx_term_doc_freq,
    # entities
    "extract_post_entities": entities.extract_post_entities,
    "entity_label_counts": entities.entity_label_counts,
    "top_entities_per_subreddit": entities.top_entities_per_subreddit,
    "entity_mentions_by_day": entities.entity_mentions_by_day,
    "unpack_entity_strings": entities.unpack_entity_strings,
    "serve_post_records": entities.serve_post_records,
    "extract_post_entities_model": entities.extract_post_entities_model,
    "entity_tagger_unlisted_names": entities.entity_tagger_unlisted_names,
    # topics
    "fit_post_topics": topics.fit_post_topics,
    "post_topic_mixtures": topics.post_topic_mixtures,
    "assign_post_topics": topics.assign_post_topics,
    "fit_hashed_topics": topics.fit_hashed_topics,
    "choose_topic_count": topics.choose_topic_count,
    "topic_fits_per_cohort": cohorts.topic_fits_per_cohort,
    "cohort_topic_stability": cohorts.cohort_topic_stability,
    "topic_counts_by_subreddit": topic_store.topic_counts_by_subreddit,
    "posts_without_topic": topic_store.posts_without_topic,
    # streams
    "enrich_headlines_stream": headline_streams.enrich_headlines_stream,
    "running_sentiment_counts": headline_streams.running_sentiment_counts,
    "running_keyword_counts": headline_streams.running_keyword_counts,
    "archive_story_messages": story_streams.archive_story_messages,
    "dedupe_story_stream": story_streams.dedupe_story_stream,
    "ingest_story_stream": story_streams.ingest_story_stream,
    "post_message_landing": post_streams.post_message_landing,
    "post_entity_stream": post_streams.post_entity_stream,
    "running_subreddit_counts": post_streams.running_subreddit_counts,
    "post_topic_stream": post_streams.post_topic_stream,
    "post_nlp_stream": post_streams.post_nlp_stream,
    "score_posts_with_saved_topics": topic_streams.score_posts_with_saved_topics,
}

# Reports whose streaming result equals a batch report's reference SQL.
SAME_AS = {
    "enrich_headlines_stream": "enrich_headlines",
    "dedupe_story_stream": "unique_story_messages",
    "ingest_story_stream": "ingest_story_feed",
    "post_message_landing": "decode_post_messages",
    "running_subreddit_counts": "subreddit_post_counts",
}
