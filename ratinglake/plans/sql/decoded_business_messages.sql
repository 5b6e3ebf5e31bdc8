SELECT topic_partition, topic_offset, doc IS NOT NULL AS is_object, b.* EXCLUDE (sent_at, topic_partition, topic_offset)
FROM business_messages
JOIN decoded_businesses b USING (topic_partition, topic_offset)
JOIN topic_messages USING (topic_partition, topic_offset)
WHERE topic = 'business'
