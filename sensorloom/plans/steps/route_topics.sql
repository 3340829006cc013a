SELECT topic, msg_partition, msg_offset, 'archive,index' || if(topic IN {{logged_topics}}, ',log', '') AS destination
FROM topic_messages
WHERE topic IN {{five_topics}}
