-- needs: brand_resolution
SELECT DISTINCT merchant, account_id, website, website_domain, website_origin
FROM brand_resolution JOIN crm_accounts USING (account_id)
WHERE coalesce(website, website_domain, website_origin) IS NOT NULL
