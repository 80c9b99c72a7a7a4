SELECT loan_data_id, min(loan_data_id) OVER copies AS kept_id, count(*) OVER copies AS group_size
FROM marketing_campaign_deposit
WINDOW copies AS (
    PARTITION BY age, job, marital_id, education_id, credit_default, balance, housing, loan, contact, contact_day,
                 contact_month, duration, campaign, pdays, previous, poutcome, subscribed_deposit)
QUALIFY loan_data_id <> kept_id
