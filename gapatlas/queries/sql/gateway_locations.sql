-- needs: brand_resolution
SELECT store_ref AS location_no, merchant_id, address1, address2, post_code, city, country_code, country,
       operating_environment, is_dcc, is_web_pay, industry_name, last_transaction_date, date_installation
FROM store_master
WHERE feed = 'gateway' AND store_ref IN (SELECT uid FROM brand_resolution WHERE data_source = 'gateway')
