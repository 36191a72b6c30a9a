-- uses: current_campaigns
WITH signals AS (
    SELECT visitor_id, session_id, max(nullif(campaign_id, '')) AS id,
           max(nullif(campaign_tag, '')) FILTER (paid) AS tag, bool_or(click_id <> '') AS clicked,
           bool_or(paid AND event_source ILIKE '%linkedin%') AS linkedin
    FROM (SELECT *, lower(medium) IN ('cpc', 'ppc', 'paid', 'paid_social') AS paid FROM web_events)
    WHERE host = 'www.example.com' AND visitor_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL HAVING bool_or(paid OR click_id <> '')
), labelled AS (
    SELECT signals.*, coalesce(known.label, 'campaign ' || id, regexp_extract(tag,
               '(?s)^(?:Acct \| )?(.*?)(?: \| [A-Za-z]{3,9} \d{4})?(?: \| \d\d? [A-Za-z]{3,9} \d{4})?$', 1)) AS label
    FROM signals LEFT JOIN current_campaigns known
        ON known.campaign_id = try_cast(regexp_extract(id, '^\d+$') AS BIGINT)
), named AS (SELECT label FROM labelled WHERE label IS NOT NULL GROUP BY label ORDER BY count(*) DESC, label LIMIT 8)
SELECT visitor_id, session_id, label,
       if(label IS NULL, if(linkedin, 'linkedin ads', if(clicked, 'google ads (untagged)', 'other paid')),
          if(label IN (FROM named), label, 'other campaigns')) AS origin
FROM labelled
