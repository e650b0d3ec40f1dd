SELECT * FROM mart_support_tickets_by_feature_week
