SELECT topic, msg_partition, msg_offset, arrival_time FROM topic_messages
