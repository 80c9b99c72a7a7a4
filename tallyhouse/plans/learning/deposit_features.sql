-- The label and the features of the model that explains subscriptions.
SELECT subscribed_deposit AS label, true AS intercept, housing IS TRUE AS housing, loan IS TRUE AS loan,
       credit_default IS TRUE AS credit_default, (contact = 'mobile') IS TRUE AS mobile,
       (poutcome = 'accepted') IS TRUE AS accepted_before, (age >= 60) IS TRUE AS senior,
       ln(1e0 + greatest(@read_dollars(balance), 0)) AS log_balance, ln(1e0 + greatest(campaign, 0)) AS log_calls
FROM marketing_campaign_deposit
WHERE subscribed_deposit IS NOT NULL
