-- uses: export_crm_feeds
FROM export_crm_feeds WHERE mode = 'incremental'
