-- Users stored under more than one split name.
SELECT user_id, count(DISTINCT split_name) AS split_count FROM {{model_training_extract}}
GROUP BY user_id HAVING count(DISTINCT split_name) > 1
