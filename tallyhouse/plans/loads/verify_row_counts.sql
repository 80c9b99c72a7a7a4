WITH stored (tbl, row_count) AS (
    VALUES ('education_status', (SELECT count(*) FROM education_status)),
           ('marital_status', (SELECT count(*) FROM marital_status)),
           ('marketing_campaign_deposit', (SELECT count(*) FROM marketing_campaign_deposit)),
           ('customers', (SELECT count(*) FROM dw_customers)),
           ('transactions', (SELECT count(*) FROM dw_transactions))
)
SELECT * FROM stored
