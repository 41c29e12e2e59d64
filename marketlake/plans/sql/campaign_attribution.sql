WITH c AS (
  SELECT * FROM ad_reports QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY report_id) = 1
)
SELECT d.user_id, d.acquisition_channel AS channel, c.campaign_id, d.created_at AS attributed_at
FROM diners d LEFT JOIN c ON c.channel = d.acquisition_channel
  AND d.created_at BETWEEN CAST(c.start_date AS TIMESTAMP) AND CAST(c.end_date AS TIMESTAMP)
WHERE d.acquisition_channel IN ('google', 'meta', 'tiktok')
QUALIFY row_number() OVER (PARTITION BY d.user_id ORDER BY c.start_date DESC, c.campaign_id) = 1
