-- needs: trailing_revenue
SELECT uid, sum(total_revenue) AS revenue FROM trailing_revenue GROUP BY uid
