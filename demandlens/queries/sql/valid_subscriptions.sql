-- uses: subscription_load
SELECT * FROM subscriptions JOIN subscription_load USING (portfolio_id) WHERE problem IS NULL
