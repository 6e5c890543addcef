SELECT request_id, member_id,
       CASE
           WHEN member_id IS NULL OR member_name IS NULL OR status IS NULL THEN 'missing_value'
           WHEN status <> 'active' THEN 'bad_status'
           WHEN member_id IN (SELECT member_id FROM gb_member)
               OR count(*) OVER (PARTITION BY member_id) > 1 THEN 'duplicate_key'
           ELSE 'ok'
       END AS outcome
FROM gb_create_request
WHERE target_table = 'gb_member'
