SELECT DISTINCT object_id, update_ts, object_value FROM deliverysystem_deliveries
