-- uses: user_states
FROM user_states QUALIFY dt = max(dt) OVER (PARTITION BY user_id)
