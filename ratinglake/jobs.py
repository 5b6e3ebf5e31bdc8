"""Registry of jobs by name. Each job takes ``(spark, data_dir)`` and returns its result."""

from __future__ import annotations

from ratinglake.analytics.audiences import co_reviewed_businesses
from ratinglake.analytics.categories import (
    category_closure_rates,
    category_pairs,
    industry_trends,
)
from ratinglake.analytics.engagement import (
    reviewer_cohort_retention,
    user_engagement_profile,
)
from ratinglake.analytics.geography import business_map_grid, nearby_competitors
from ratinglake.analytics.performance import (
    business_performance,
    chain_performance,
    top_businesses_by_city_category,
)
from ratinglake.analytics.sentiment import customer_sentiment
from ratinglake.analytics.sketches import (
    approx_arrival_lag_quantiles,
    approx_category_audience_overlap,
    approx_distinct_reviewers,
    approx_most_reviewed,
)
from ratinglake.analytics.star import dashboard_cube, star_join
from ratinglake.analytics.timelines import (
    business_rating_movers,
    business_rolling_rating,
    review_bursts,
)
from ratinglake.models.closure import closure_risk_model
from ratinglake.models.fake_accounts import fake_account_model
from ratinglake.models.forecast import category_volume_forecast
from ratinglake.models.ratings import bias_adjusted_ratings, rating_prediction
from ratinglake.models.recommendations import business_recommendations
from ratinglake.models.segments import reviewer_segments
from ratinglake.models.suspicion import suspicious_reviewer_detection
from ratinglake.models.usefulness import review_usefulness_model
from ratinglake.network.agreement import friend_rating_agreement
from ratinglake.network.groups import friend_communities, friend_components
from ratinglake.network.influence import friend_influence_rank
from ratinglake.network.links import friend_network_stats
from ratinglake.plans.aggregates import (
    business_category_bridge,
    daily_aggregate,
    daily_aggregate_incremental,
)
from ratinglake.plans.backfills import (
    append_review_snapshots,
    archive_review_topic,
    backfill_review_table,
    business_changes,
    compacted_user_table,
    entries_at_load_time,
    export_businesses_in_all_formats,
    log_business_rows,
    quarantined_user_messages,
    republish_reviews,
    roll_businesses_forward,
)
from ratinglake.plans.change_capture import (
    change_feed_apply,
    snapshot_catalog,
    snapshot_change_capture,
)
from ratinglake.plans.daily_clean import dimension_daily_clean, review_daily_clean
from ratinglake.plans.end_to_end import files_to_dashboard
from ratinglake.plans.erasure import user_erasure
from ratinglake.plans.exports import (
    business_snapshot_export,
    review_snapshot_export,
    user_snapshot_export,
)
from ratinglake.plans.history import business_history, review_business_as_of
from ratinglake.plans.ingest import (
    all_topics_ingest_restart,
    business_stream_ingest,
    review_stream_ingest,
    user_stream_ingest,
    user_stream_keep_latest,
)
from ratinglake.plans.loads import (
    business_warehouse_load,
    review_warehouse_load,
    user_warehouse_load,
    warehouse_csv_append,
)
from ratinglake.plans.maintenance import (
    business_table_rebuild,
    review_table_merge,
    review_table_restore,
)
from ratinglake.plans.publish import (
    business_file_publish,
    review_file_publish,
    user_file_publish,
)
from ratinglake.plans.refresh import daily_refresh
from ratinglake.plans.repairs import quarantine_replay
from ratinglake.plans.replication import live_table_replication
from ratinglake.plans.reports import live_warehouse_reports
from ratinglake.plans.star_schema import star_schema_load
from ratinglake.plans.steps import (
    business_decimals,
    change_labels,
    changed_business_rows,
    cleaning_outcomes,
    decoded_business_messages,
    encoded_reviews,
    flat_review_messages,
    friend_counts,
    friend_list_pieces,
    latest_business_records,
    listed_categories,
    located_businesses,
    named_states,
    repeated_user_ids,
    review_items,
    stored_user_columns,
)
from ratinglake.quality.files import source_file_audit
from ratinglake.quality.listings import duplicate_listing_clusters
from ratinglake.quality.records import (
    column_profile,
    counter_reconciliation,
    duplicate_key_audit,
    orphan_reference_audit,
)
from ratinglake.quality.topics import (
    message_quarantine,
    message_schema_drift,
    topic_offset_gaps,
    user_batch_duplicate_audit,
)
from ratinglake.streaming.activity import (
    stream_reviewer_sessions,
    stream_trending_businesses,
)
from ratinglake.streaming.alerts import stream_negative_streak_alerts
from ratinglake.streaming.change_feed import stream_change_feed
from ratinglake.streaming.enrichment import (
    stream_early_review_match,
    stream_review_enrich,
)
from ratinglake.streaming.health import stream_topic_health
from ratinglake.streaming.ratings import (
    stream_daily_sentiment,
    stream_live_business_rating,
)
from ratinglake.streaming.resends import stream_review_dedup

JOBS = {
    job.__name__: job
    for job in (
        business_file_publish,
        review_file_publish,
        user_file_publish,
        business_stream_ingest,
        review_stream_ingest,
        user_stream_ingest,
        user_stream_keep_latest,
        all_topics_ingest_restart,
        business_snapshot_export,
        review_snapshot_export,
        user_snapshot_export,
        business_warehouse_load,
        review_warehouse_load,
        user_warehouse_load,
        warehouse_csv_append,
        daily_refresh,
        files_to_dashboard,
        live_table_replication,
        live_warehouse_reports,
        quarantine_replay,
        star_schema_load,
        daily_aggregate,
        daily_aggregate_incremental,
        business_category_bridge,
        republish_reviews,
        archive_review_topic,
        log_business_rows,
        quarantined_user_messages,
        backfill_review_table,
        compacted_user_table,
        export_businesses_in_all_formats,
        entries_at_load_time,
        append_review_snapshots,
        business_changes,
        roll_businesses_forward,
        snapshot_catalog,
        snapshot_change_capture,
        change_feed_apply,
        user_erasure,
        review_daily_clean,
        dimension_daily_clean,
        business_history,
        review_business_as_of,
        business_table_rebuild,
        review_table_merge,
        review_table_restore,
        encoded_reviews,
        decoded_business_messages,
        flat_review_messages,
        stored_user_columns,
        located_businesses,
        listed_categories,
        friend_list_pieces,
        friend_counts,
        business_decimals,
        named_states,
        latest_business_records,
        repeated_user_ids,
        change_labels,
        review_items,
        changed_business_rows,
        cleaning_outcomes,
        source_file_audit,
        duplicate_listing_clusters,
        duplicate_key_audit,
        orphan_reference_audit,
        column_profile,
        counter_reconciliation,
        message_quarantine,
        message_schema_drift,
        topic_offset_gaps,
        user_batch_duplicate_audit,
        co_reviewed_businesses,
        industry_trends,
        category_closure_rates,
        category_pairs,
        user_engagement_profile,
        reviewer_cohort_retention,
        business_map_grid,
        nearby_competitors,
        business_performance,
        top_businesses_by_city_category,
        chain_performance,
        customer_sentiment,
        approx_distinct_reviewers,
        approx_arrival_lag_quantiles,
        approx_most_reviewed,
        approx_category_audience_overlap,
        star_join,
        dashboard_cube,
        business_rolling_rating,
        business_rating_movers,
        review_bursts,
        friend_rating_agreement,
        friend_components,
        friend_communities,
        friend_influence_rank,
        friend_network_stats,
        stream_trending_businesses,
        stream_reviewer_sessions,
        stream_negative_streak_alerts,
        stream_change_feed,
        stream_review_enrich,
        stream_early_review_match,
        stream_topic_health,
        stream_live_business_rating,
        stream_daily_sentiment,
        stream_review_dedup,
        closure_risk_model,
        category_volume_forecast,
        bias_adjusted_ratings,
        rating_prediction,
        business_recommendations,
        reviewer_segments,
        suspicious_reviewer_detection,
        fake_account_model,
        review_usefulness_model,
    )
}
