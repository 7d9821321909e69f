SELECT * EXCLUDE (stage, model_id, probability) FROM (${staged_scores}) WHERE stage = 'Staging'
