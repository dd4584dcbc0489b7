-- uses: sync_calls, sync_survey_responses, survey_change_log, sync_survey_people, refresh_mailboxes, sync_support_conversations, support_backlog_snapshots, sync_email_campaigns, sync_email_marketing, sync_applicants, load_ad_costs, load_app_reports, load_web_analytics
SELECT load_name, row_count, total::bigint AS total
FROM (
    SELECT 'sync_calls', count(*), coalesce(sum(duration), 0) FROM sync_calls
    UNION ALL
    SELECT 'sync_survey_responses', count(*), coalesce(sum(score), 0) FROM sync_survey_responses
    UNION ALL
    SELECT 'survey_change_log', count(*), coalesce(sum(score_new), 0) FROM survey_change_log
    UNION ALL
    SELECT 'sync_survey_people', count(*), NULL FROM sync_survey_people
    UNION ALL
    SELECT 'refresh_mailboxes', count(*), NULL FROM refresh_mailboxes
    UNION ALL
    SELECT 'sync_support_conversations', count(*), NULL FROM sync_support_conversations
    UNION ALL
    SELECT 'support_backlog_snapshots', count(*), NULL FROM support_backlog_snapshots
    UNION ALL
    SELECT 'sync_email_campaigns', count(*), NULL FROM sync_email_campaigns
    UNION ALL
    SELECT 'sync_email_marketing', count(*), NULL FROM sync_email_marketing
    UNION ALL
    SELECT 'sync_applicants', count(*), NULL FROM sync_applicants
    UNION ALL
    SELECT 'load_ad_costs', count(*), coalesce(sum(clicks), 0) FROM load_ad_costs
    UNION ALL
    SELECT 'load_app_reports', count(*), coalesce(sum(event_count), 0) FROM load_app_reports
    UNION ALL
    SELECT 'load_web_analytics', count(*), coalesce(sum(sessions), 0) FROM load_web_analytics
) AS parts(load_name, row_count, total)
