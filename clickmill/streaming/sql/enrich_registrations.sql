-- uses: checked_messages
SELECT log_offset, user_id, site_id, regexp_extract(doc ->> 'email', '@([^@]*)$', 1) AS email_domain,
       lower(email_domain) NOT IN (
           'gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com', 'freemail.example', 'postbox.example'
       ) AS is_corporate_email
FROM checked_messages
WHERE topic = 'user-registrations' AND well_formed AND user_id <> '' AND (doc ->> 'email') <> ''
