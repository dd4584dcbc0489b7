-- uses: sync_surveys
FROM sync_surveys
