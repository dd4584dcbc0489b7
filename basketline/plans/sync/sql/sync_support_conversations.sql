-- uses: conversations_after_each_run
SELECT * EXCLUDE run_at FROM conversations_after_each_run QUALIFY run_at = max(run_at) OVER ()
