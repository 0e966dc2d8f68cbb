-- Loads that arrive in order get the same keys as a history built at once.
-- uses: dim_user_history
FROM dim_user_history
