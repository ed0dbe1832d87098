-- Stored records of two chosen topics.
SELECT topic, "partition", "offset", key, value FROM topic_records
WHERE topic IN ('shop_kr.shop_kr.user_activity_log', 'shop_staging.shop_staging.user_activity_log')
