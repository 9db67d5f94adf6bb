"""CSV test data for five synthetic trips whose expected results were calculated by hand."""

FILES = {
    "trips.csv": """\
trip_id,driver_id,vehicle_id,trip_date,time_of_day,distance_km,duration_min,\
route_risk_rating,speed_violation
1,1,2,2023-01-05,Night,100.0,90,8.0,True
2,2,1,2023-01-31,Morning,0.0,1,0.0,False
3,3,3,2023-02-01,Afternoon,2000.0,1440,10.0,False
4,4,1,2024-12-31,Evening,50.0,0,4.0,True
5,99,99,,Dawn,10.0,15,5.0,
""",
    "drivers.csv": """\
driver_id,driver_age,experience_years,fatigue_score,license_class,region
1,24,0,9.5,A,North
2,25,10,0.0,B,South
3,55,12,5.0,A,East
4,56,3,2.5,C,West
""",
    "vehicles.csv": """\
vehicle_id,vehicle_age,maintenance_score,cargo_weight_compliance,vehicle_type,mileage
1,0,10.0,True,Van,0
2,20,2.5,False,Truck,500000
3,31,7.0,True,Truck,500001
""",
    "environment.csv": """\
trip_id,weather_condition,road_type,visibility_score,road_condition
1,Stormy,Mountain,1.5,Wet
2,Clear,Highway,10.0,Dry
3,Clear,Urban,8.0,Dry
4,Hail,Rural,4.0,Icy
""",
    "incidents.csv": """\
incident_id,trip_id,incident_type,severity,injury_reported,damage_cost_usd
1,1,Collision,High,True,1000.0
2,1,Rollover,Low,False,501.0
3,3,NA,Medium,False,300.0
3,77,Collision,Low,False,200001.0
""",
}
