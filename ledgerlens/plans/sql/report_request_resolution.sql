-- Each report request resolved to the name, industry, horizon and language the report uses.
SELECT request_id, business_id,
       coalesce(company_name, 'My SME') AS company_name,
       coalesce(industry, 'Retail') AS industry,
       coalesce(industry, 'Retail') IN (SELECT industry FROM industry_norms) AS industry_known,
       coalesce(horizon_months, 3) AS horizon,
       coalesce(horizon_months, 3) IN (3, 4, 6) AS horizon_valid,
       coalesce(language, 'English') AS language
FROM report_requests
