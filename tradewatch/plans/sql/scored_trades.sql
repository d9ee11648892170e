-- uses: scores_by_model, newest_model
SELECT * FROM scores_by_model WHERE model_id = (SELECT model_id FROM newest_model)
