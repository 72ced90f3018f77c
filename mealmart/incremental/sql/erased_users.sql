SELECT DISTINCT user_id FROM user_updates
WHERE user_id IS NOT NULL AND upper(trim(action, ' ')) = 'DELETE'
