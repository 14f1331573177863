-- needs: leads_in_core_regions
SELECT * FROM leads_in_core_regions WHERE is_warm
