SELECT topic AS source_topic, count(*) AS n_documents
FROM {{distinct_messages}}
WHERE is_object AND topic IN {{five_topics}}
GROUP BY topic
