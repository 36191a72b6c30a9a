-- The newest version of every campaign, with its label.
SELECT campaign_id, campaign_name, updated_at,
       coalesce(regexp_extract(campaign_name,
                    '(?s)^(?:Acct \| )?(.*?)(?: \| [A-Za-z]{3,9} \d{4})?(?: \| \d\d? [A-Za-z]{3,9} \d{4})?$', 1),
                'campaign ' || campaign_id) AS label
FROM campaign_history
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC, campaign_name DESC NULLS LAST) = 1
