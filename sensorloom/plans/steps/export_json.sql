SELECT json_merge_patch('{}', to_json(struct_pack(device_id, topic, sensor_id, location, device_type)))::VARCHAR AS doc
FROM device_sensors
