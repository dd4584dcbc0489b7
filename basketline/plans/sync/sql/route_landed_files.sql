SELECT
    account_id, file_path,
    CASE
        WHEN file_path ^@ 'adwords' THEN 'search_ads'
        WHEN file_path ^@ 'facebook' THEN 'social_ads'
        WHEN file_path ^@ 'GoogleAnalytics' THEN 'web_analytics'
        WHEN NOT file_path ^@ 'firebase' THEN NULL
        WHEN contains(file_path, 'session_start') THEN 'app_sessions'
        WHEN contains(file_path, 'ecomerce_purchase') THEN 'app_purchases'
        ELSE 'app_events'
    END AS dataset,
    dataset IS NOT NULL AND (
        dataset = 'web_analytics'
        OR file_path = max(file_path) OVER (PARTITION BY account_id, run_at, dataset)) AS selected,
    if(dataset IS NULL, NULL, format(
        'processed_files/{}_{}.{}',
        file_path[:-5], strftime(make_timestamp(epoch_us(run_at)), '%Y%m%d'), file_path[-3:]
    )) AS archive_path
FROM landed_files
WHERE NOT suffix(file_path, '/')
