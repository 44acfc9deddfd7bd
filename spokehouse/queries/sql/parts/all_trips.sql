WITH staged AS ${stg_trips} FROM ${derived_trips(staged)}
