-- The campaign rows in the warehouse's columns, and whether any text is over its limit.
SELECT *,
       coalesce(length(job) > 100 OR length(contact) > 50 OR length("month") > 10
                OR length(previous_campaign_outcome) > 50, false) AS too_long
FROM (
    SELECT loan_data_id, age,
           left(job, 100) || rtrim(substr(job, 101), ' ') AS job,
           marital_id, education_id, credit_default AS "default",
           @read_dollars(balance) AS balance,
           housing, loan,
           left(contact, 50) || rtrim(substr(contact, 51), ' ') AS contact,
           contact_day AS "day",
           left(contact_month, 10) || rtrim(substr(contact_month, 11), ' ') AS "month",
           duration, CAST(floor(duration / 365) AS INTEGER) AS duration_in_year, campaign,
           pdays AS days_since_last_campaign, previous AS previous_campaign_contacts,
           left(poutcome, 50) || rtrim(substr(poutcome, 51), ' ') AS previous_campaign_outcome,
           subscribed_deposit, created_at, updated_at
    FROM marketing_campaign_deposit
)
